"""nightjar: a two-layer threat-detection engine on Spark.

Layer one turns network telemetry into behavioural signals with tumbling, hopping and
session windows; layer two correlates the signals of one host inside a rule's time span
into detections. An identity branch normalises vendor login logs and finds impossible
travel. Everything is written with the DataFrame API so the same code runs on batch
tables and on Structured Streaming.
"""

__version__ = "0.1.0"
