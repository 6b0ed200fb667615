"""JSON sources and sinks: exact round trips of the tables through JSON in every accepted
layout, and malformed records dropped or kept aside."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from nightjar.sources.ingest import one_delivery
from nightjar.sources.schemas import TABLES
from nightjar.sources.sinks import write_json
from nightjar.sources.tables import read_events_json, read_table, read_table_json


def _rows(df) -> Counter:
    def frozen(v):
        if isinstance(v, list):
            return tuple(frozen(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(frozen(x) for x in v)
        return v
    return Counter(tuple(frozen(v) for v in r) for r in df.collect())


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="json-"))


@pytest.mark.parametrize("name", ["net_events", "detection_rules", "entra_signins", "okta_events", "vpn_logins",
                                  "ad_logons"])
def test_json_lines_round_trip(spark, data_dir, scratch, name):
    table = read_table(spark, str(data_dir / "odd"), name)
    write_json(table, str(scratch / name))
    back = read_events_json(spark, str(scratch / name)) if name == "net_events" else \
        read_table_json(spark, str(scratch / name), name)
    assert back.columns == table.columns
    assert _rows(back) == _rows(table)


def test_event_arrays_objects_and_bad_lines(spark, scratch):
    # Made up for the test: three events, one malformed line.
    a = {"event_id": 1, "event_time": "2026-03-02T10:00:00Z", "src_ip": "10.0.0.5", "dest_port": 22}
    b = {"event_id": 2, "ts": "2026-03-02T10:00:05Z", "src_ip": "10.0.0.5", "dest_port": 445}
    c = {"event_id": 3, "event_time": "2026-03-02T10:00:09Z", "src_ip": "10.0.0.6", "bytes_transferred": 12}
    (scratch / "array").mkdir()
    (scratch / "array" / "events.json").write_text(json.dumps([a, b]))
    (scratch / "single").mkdir()
    (scratch / "single" / "event.json").write_text(json.dumps(c, indent=2))
    (scratch / "lines").mkdir()
    (scratch / "lines" / "events.jsonl").write_text(
        "\n".join([json.dumps(a), "{not json", json.dumps(b), json.dumps(c)]) + "\n")
    arr = read_events_json(spark, str(scratch / "array"), multi_line=True)
    assert sorted(r.event_id for r in arr.collect()) == [1, 2]
    one = read_events_json(spark, str(scratch / "single"), multi_line=True).collect()
    assert [(r.event_id, r.bytes_transferred) for r in one] == [(3, 12)]
    lines = read_events_json(spark, str(scratch / "lines"))
    assert sorted(r.event_id for r in lines.collect()) == [1, 2, 3]
    kept = read_events_json(spark, str(scratch / "lines"), corrupt_column="_bad").collect()
    assert [r._bad for r in kept if r._bad is not None] == ["{not json"]
    assert len(kept) == 4
    assert set(TABLES["net_events"].fieldNames()) <= set(lines.columns)


def test_one_row_for_each_event(spark):
    # Made-up events: delivered once, twice, and without an id.
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (None, "d")]
    got = one_delivery(spark.createDataFrame(rows, "event_id long, comment string")).collect()
    assert Counter(map(tuple, got)) == Counter(set(rows))
