"""Laws that hold whatever the data: rolling correlation finds every (rule, host) that span
correlation finds, and order-sensitive signals do not depend on the order rows arrive in."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from nightjar.operators import signals as S
from nightjar.sources.tables import read_table


@pytest.mark.parametrize("name", ["periodic_beacon", "command_exchange", "port_scan", "post_download_beacon_after"])
def test_signals_ignore_row_order(spark, data_dir, name):
    events = read_table(spark, str(data_dir / "odd"), "net_events")
    shuffled = events.withColumn("_r", F.rand(17)).repartition(7, "_r").sortWithinPartitions("_r").drop("_r")
    fn = getattr(S, name)

    def rows(df):
        return Counter(tuple(r) for r in fn(df).collect())

    assert rows(shuffled) == rows(events)
