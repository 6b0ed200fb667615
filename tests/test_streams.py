"""Streaming jobs: fed the tables in arrival order as several files, stopped half-way and
restarted from their state, they end with exactly the rows of the batch jobs; a replayed
micro-batch adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightjar.operators import envelope
from nightjar.operators import identity as I
from nightjar.sources.schemas import NET_EVENTS, VPN_LOGINS
from nightjar.sources.tables import read_table
from nightjar.streaming import dedup, identity_stream, signals_stream


def split_in_order(table: Path, out: Path, parts: int, prefix: str) -> list[Path]:
    """Cut a Parquet table into ``parts`` files in stored (arrival) order, with rising
    modification times so that a file source picks them up in that order."""
    data = pq.read_table(table)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        f = out / f"{prefix}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), f)
        os.utime(f, (1_000_000 + i, 1_000_000 + i))
        files.append(f)
    return files


def _frozen(v):
    return tuple(_frozen(x) for x in v) if isinstance(v, list) else v


def same_rows(got, expected) -> None:
    """Equal multisets of rows (small results, compared on the test side)."""
    assert got.columns == expected.columns
    a = Counter(tuple(_frozen(v) for v in r) for r in got.collect())
    b = Counter(tuple(_frozen(v) for v in r) for r in expected.collect())
    assert sum(a.values()) == sum(b.values())
    assert a == b


@pytest.fixture()
def scratch():
    return Path(tempfile.mkdtemp(prefix="stream-"))


def _feed(scratch: Path, files: list[Path], upto: int) -> Path:
    src = scratch / "source"
    src.mkdir(exist_ok=True)
    for f in files[:upto]:
        target = src / f.name
        if not target.exists():
            shutil.copy2(f, target)
    return src


def test_signals_stream_restart_equals_batch(spark, data_dir, scratch):
    root = data_dir / "sf0.001"
    staged = scratch / "staged"
    staged.mkdir()
    files = split_in_order(root / "net_events.parquet", staged, 3, "net_events")
    # Made up for the test: an event stamped two days after its arrival, which must not make later ones late.
    events = pq.read_table(files[0])
    ahead = events.slice(0, 1).to_pylist()[0]
    ahead["event_time"] = ahead["ingest_time"] + dt.timedelta(days=2)
    pq.write_table(pa.concat_tables([events, pa.Table.from_pylist([ahead], events.schema)]), files[0])
    os.utime(files[0], (1_000_000, 1_000_000))
    state = str(scratch / "state")
    src = _feed(scratch, files, 2)
    signals_stream.run_signals_stream(spark, str(src), state, files_per_trigger=1, close=False)
    src = _feed(scratch, files, 3)
    early = signals_stream.stored_signals(spark, state).count()
    signals_stream.run_signals_stream(spark, str(src), state, files_per_trigger=1)
    got = signals_stream.stored_signals(spark, state)
    same_rows(got, envelope.all_signals(spark.read.schema(NET_EVENTS).parquet(str(src))))
    # Signals appear while the stream runs, not only at its end.
    assert 0 < early < got.count()


# The generated tables hold each vendor feed in time order; the odd copy is shuffled over
# its whole week, so most logins arrive days late.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_stream_restart_equals_batch(spark, data_dir, scratch, folder):
    root = data_dir / folder
    staged = scratch / "staged"
    staged.mkdir()
    parts = {name: split_in_order(root / f"{name}.parquet", staged, 3, name) for name in identity_stream.SOURCES}
    state = str(scratch / "state")
    src = scratch / "source"
    src.mkdir()
    folders = {name: (str(src), f"{name}-*.parquet") for name in identity_stream.SOURCES}
    for name in parts:
        _feed(scratch, parts[name], 2)
    identity_stream.run_travel_stream(spark, folders, state, files_per_trigger=1)
    for name in parts:
        _feed(scratch, parts[name], 3)
    identity_stream.run_travel_stream(spark, folders, state, files_per_trigger=1)
    got = identity_stream.stored_travel(spark, state)
    tables = [read_table(spark, str(root), t) for t in identity_stream.SOURCES]
    expected = I.impossible_travel(I.normalize_identity(*tables))
    same_rows(got, expected)


def test_late_login_corrects_stored_travel(spark, scratch):
    # Made up for the test: a login in Tokyo between two in Paris arrives eight hours late.
    schema = I.normalize_vpn(spark.createDataFrame([], VPN_LOGINS)).schema

    def logins(*rows):
        fill = dict.fromkeys(["event_type", "mfa_result", "device_trust", "asn_reputation"], "unknown")
        fill |= {"source_system": "vpn", "auth_result": "success", "user_id": "ana", "risk_score": 0}
        return spark.createDataFrame([tuple({**fill, **r}.get(f) for f in schema.names) for r in rows], schema)

    paris, tokyo = {"city": "Paris", "latitude": 48.9, "longitude": 2.4}, {"city": "Tokyo", "latitude": 35.7, "longitude": 139.7}
    first = logins({"event_ref": "a", "event_time": dt.datetime(2026, 1, 5, 8), **paris},
                   {"event_ref": "c", "event_time": dt.datetime(2026, 1, 5, 20), **paris})
    late = logins({"event_ref": "b", "event_time": dt.datetime(2026, 1, 5, 12), **tokyo})
    state = str(scratch / "state")
    assert identity_stream.stored_travel(spark, state).count() == 0
    identity_stream.correct_detections(first, 0, state)
    assert identity_stream.stored_travel(spark, state).count() == 0
    for _ in range(2):  # the second time as after a restart
        identity_stream.correct_detections(late, 1, state)
        got = identity_stream.stored_travel(spark, state)
        same_rows(got, I.impossible_travel(first.union(late)))
        assert got.count() == 2
    # Another login in Tokyo, an hour before the last one in Paris, changes the last pair.
    again = logins({"event_ref": "d", "event_time": dt.datetime(2026, 1, 5, 19), **tokyo})
    identity_stream.correct_detections(again, 2, state)
    same_rows(identity_stream.stored_travel(spark, state), I.impossible_travel(first.union(late).union(again)))


def test_dedup_stream_restart_equals_batch(spark, data_dir, scratch):
    # The odd copy is shuffled over its whole week, so most rows arrive hours behind others.
    root = data_dir / "odd"
    staged = scratch / "staged"
    staged.mkdir()
    files = split_in_order(root / "net_events.parquet", staged, 4, "net_events")
    out, ckpt = str(scratch / "out"), str(scratch / "checkpoint")
    dedup.run_dedup_stream(spark, str(_feed(scratch, files, 2)), out, ckpt, files_per_trigger=1)
    dedup.run_dedup_stream(spark, str(_feed(scratch, files, 4)), out, ckpt, files_per_trigger=1)
    got = dedup.stored_events(spark, out)
    events = read_table(spark, str(root), "net_events")
    assert got.count() == got.select("event_id").distinct().count()
    assert events.count() > events.select("event_id").distinct().count()
    same_rows(got.select(*events.columns), events.dropDuplicates(["event_id"]))


def test_signals_stream_keeps_few_state_stores(spark, data_dir, scratch):
    # Every store takes disk even when empty, so neither signals nor shuffle partitions may multiply them.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        signals_stream.run_signals_stream(spark, str(data_dir / "sf0.001"), str(scratch), pattern="net_events.parquet", close=False)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [p for p in scratch.glob("checkpoint/*/state/*/*") if p.name.isdigit()]
    assert 0 < len(stores) <= 5 * 2 * spark.sparkContext.defaultParallelism
