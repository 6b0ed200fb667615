"""Layer-2 correlation: signals of one entity that together satisfy a rule become a detection.

Rules are data: each row of the catalogue names its required signal types and a time
span W. The catalogue is joined to the signals by type, so one pass serves every rule.

Rolling and ordered correlation look back (or ahead) at most W from any signal. Signals
are therefore split into time buckets of several W per (rule, entity); rows within W of the
neighbouring bucket are also copied there as context, so every look-up stays inside one
(rule, entity, bucket) partition. A host that emits a large share of all signals is
spread over its buckets instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.functions.network import micros
from nightjar.operators.grouped import apply_per_slot

MINUTE_US = 60_000_000
# Rule catalogues up to this many rows are broadcast to the signal join; larger ones
# are shuffled like any other table.
MAX_BROADCAST_RULES = 100_000
# Up to this many hosts that have all types of a rule are sent to every executor.
MAX_BROADCAST_HOSTS = 1_000_000

BUCKET = "_bucket"
HOME = "_home"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def usable_signals(signal_feed: DataFrame) -> DataFrame:
    """Signals with a source and a time, one row per signal_id (copies removed)."""
    rows = signal_feed.filter(F.col("src_ip").isNotNull() & F.col("signal_time").isNotNull())
    return rows.dropDuplicates(["signal_id"])


def rule_types(rules: DataFrame) -> DataFrame:
    """One row per (rule, distinct required type) with the rule's span and type set."""
    types = F.array_sort(F.array_distinct("required_signals"))
    return rules.select(
        "rule_id", "detection_type", "severity", "confidence",
        (F.col("time_window_minutes").cast("long") * MINUTE_US).alias("_w_us"),
        types.alias("_types"),
        F.size(types).alias("_k"),
        F.col("required_signals").alias("_stages"),
        F.explode(types).alias("signal_type"),
    )


def signals_for_rules(signals: DataFrame, rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Signals tagged with each rule that requires their type (exact, case-sensitive);
    ``keep`` names further signal columns to carry along."""
    rt = broadcast_if_small(rule_types(rules), MAX_BROADCAST_RULES)
    base = ["signal_id", "signal_type", "src_ip", "dest_ip", "signal_time", "attributes"]
    sig = signals.select(*base, *[c for c in keep if c not in base])
    return sig.join(rt.withColumnRenamed("severity", "rule_severity"), "signal_type") \
        .withColumn("_t", micros("signal_time"))


def signals_of_complete_hosts(signals: DataFrame, rules: DataFrame) -> DataFrame:
    """Signals whose host has, at any times, all types of a rule that requires theirs. No other signal can be
    in a detection of that host.

    Most signals are of a few common types, at hosts without the rare types that rules ask for beside them.
    They are left out where they are read, before anything is shuffled."""
    lists = rules.select(F.array_sort(F.array_distinct("required_signals")).alias("_types")).distinct()
    types = broadcast_if_small(lists.select("_types", F.explode("_types").alias("signal_type")), MAX_BROADCAST_RULES)
    hosts = (signals.select("src_ip", "signal_type").distinct().join(types, "signal_type")
             .groupBy("src_ip", "_types").count().where(F.col("count") == F.size("_types"))
             .groupBy("src_ip").agg(F.array_distinct(F.flatten(F.collect_list("_types"))).alias("_wanted")))
    if hosts.limit(MAX_BROADCAST_HOSTS + 1).count() > MAX_BROADCAST_HOSTS:
        return signals
    return signals.join(F.broadcast(hosts), "src_ip").where(F.array_contains("_wanted", F.col("signal_type"))).select(*signals.columns)


def _rule_cols() -> list[Column]:
    return [F.first("detection_type").alias("detection_type"),
            F.first("rule_severity").alias("severity"),
            F.first("confidence").alias("confidence")]


# ---------------------------------------------------------------- span correlation

def correlate_span(signals: DataFrame, rules: DataFrame, entity: Sequence[str] = ("src_ip",)) -> DataFrame:
    """Per rule and entity: every required type present and the last minus the first
    required-type signal time at most W (inclusive)."""
    entity = list(entity)
    tagged = signals_for_rules(signals, rules)
    for c in entity:
        tagged = tagged.filter(F.col(c).isNotNull())
    out = tagged.groupBy("rule_id", *entity).agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.min("signal_time").alias("first_signal_time"),
        F.max("signal_time").alias("last_signal_time"),
        F.size(F.collect_set("signal_type")).alias("_present"),
        F.first("_k").alias("_k"), F.first("_w_us").alias("_w_us"), *_rule_cols(),
    )
    span = micros("last_signal_time") - micros("first_signal_time")
    out = out.filter((F.col("_present") == F.col("_k")) & (span <= F.col("_w_us")))
    return out.select("rule_id", *entity, "detection_type", "severity", "confidence", "signal_count",
                      "first_signal_time", "last_signal_time")


# ---------------------------------------------------------------- rolling correlation

def span_bucket(time_us: str, spans: int = 1) -> Column:
    """Number of the bucket, ``spans`` rule spans long, that holds ``time_us``. A rule that wants
    all its signals at one instant has a span of 0 and buckets of a microsecond."""
    return F.floor(F.col(time_us) / (F.greatest(F.col("_w_us"), F.lit(1)) * spans))


# Rolling correlation looks back within groups of this many spans.
ROLLING_GROUP_SPANS = 16


def _with_lookback(df: DataFrame) -> DataFrame:
    """Rows in their own group of spans (``_home``); those at most W before the next group
    are also copied there as context."""
    g = span_bucket("_t", ROLLING_GROUP_SPANS)
    end = (g + 1) * F.greatest(F.col("_w_us"), F.lit(1)) * ROLLING_GROUP_SPANS
    near = F.col("_t") + F.col("_w_us") >= end
    groups = F.sequence(g, g + F.when(near, 1).otherwise(0))
    return df.withColumn(BUCKET, F.explode(groups)).withColumn(HOME, F.col(BUCKET) == g)


def longest_span_us(rules: DataFrame) -> int:
    """The longest rule span W in microseconds (a single scalar of the catalogue)."""
    minutes = rules.agg(F.max("time_window_minutes")).first()[0]
    return int(minutes or 0) * MINUTE_US


def _max_types(rules: DataFrame) -> int:
    """Largest number of distinct required types of any rule (a single scalar)."""
    row = rules.agg(F.max(F.size(F.array_distinct("required_signals")))).first()
    return int(row[0] or 0)


def rolling_incidents(tagged: DataFrame, rules: DataFrame, entity: Sequence[str]) -> DataFrame:
    """Incident starts per (rule, entity): a required-type signal at t completes when every
    required type occurs in [t - W, t]; a completion with no other completion in the
    W before it starts an incident. Returns rule columns, entity, ``detected_at``."""
    entity = list(entity)
    j_max = _max_types(rules)
    part = ["rule_id", *entity, BUCKET]
    # A signal travels with the place of its type in the rule's list instead of the rule's texts.
    place = (F.array_position("_types", F.col("signal_type")) - 1).cast("int").alias("_place")
    rows = _with_lookback(tagged.select("rule_id", *entity, "_t", "_w_us", "_k", place))
    upto = Window.partitionBy(*part).orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    complete = F.lit(True)
    for j in range(j_max):
        last = F.max(F.when(F.col("_place") == j, F.col("_t"))).over(upto)
        complete = complete & ((F.lit(j) >= F.col("_k")) | (last >= F.col("_t") - F.col("_w_us")))
    done = rows.withColumn("_done", complete).filter(F.col(HOME) & F.col("_done"))
    done = done.select("rule_id", *entity, "_t", "_w_us").distinct()
    again = _with_lookback(done)
    before = Window.partitionBy(*part).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.max("_t").over(before)
    starts = again.withColumn("_prev", prev).filter(
        F.col(HOME) & (F.col("_prev").isNull() | (F.col("_prev") < F.col("_t") - F.col("_w_us"))))
    about = rules.select("rule_id", "detection_type", F.col("severity").alias("rule_severity"), "confidence").dropDuplicates(["rule_id"])
    return (starts.select("rule_id", *entity, F.col("_t").alias("_d"), "_w_us")
            .join(broadcast_if_small(about, MAX_BROADCAST_RULES), "rule_id"))


def incident_evidence(incidents: DataFrame, tagged: DataFrame, entity: Sequence[str],
                      extracts: Sequence[Column] = ()) -> DataFrame:
    """Join each incident to its required-type signals in [detected_at - W, detected_at]
    and aggregate them. Incidents of one (rule, entity) lie more than W apart, so a group
    of spans holds few of them and every signal belongs to at most one."""
    entity = list(entity)
    inc = incidents.withColumn(BUCKET, span_bucket("_d", ROLLING_GROUP_SPANS))
    sig = _with_lookback(tagged.select("rule_id", *entity, "signal_id", "signal_type", "signal_time",
                                       "attributes", "_t", "_w_us")).drop(HOME, "_w_us")
    joined = inc.join(sig, ["rule_id", *entity, BUCKET]).filter(
        (F.col("_t") <= F.col("_d")) & (F.col("_t") >= F.col("_d") - F.col("_w_us")))
    return joined.groupBy("rule_id", *entity, "_d").agg(
        F.min("signal_time").alias("first_signal_time"),
        F.count(F.lit(1)).alias("signal_count"),
        F.first("detection_type").alias("detection_type"),
        F.first("rule_severity").alias("severity"),
        F.first("confidence").alias("confidence"),
        *extracts,
    ).withColumn("detected_at", F.timestamp_micros("_d")).drop("_d")


def correlate_rolling(signals: DataFrame, rules: DataFrame, entity: Sequence[str] = ("src_ip",),
                      extracts: Sequence[Column] = ()) -> DataFrame:
    """Rolling-window detections for every rule: one row per incident with detected_at,
    first_signal_time, signal_count, rule columns and any ``extracts``."""
    entity = list(entity)
    tagged = signals_for_rules(signals, rules, keep=entity)
    for c in entity:
        tagged = tagged.filter(F.col(c).isNotNull())
    incidents = rolling_incidents(tagged, rules, entity)
    return incident_evidence(incidents, tagged, entity, extracts)


def latest_attribute(signal_type: str, key: str) -> Column:
    """Text of ``key`` in the attributes of the latest ``signal_type`` signal (ties: the
    highest signal_id); null when the key is missing or the JSON is invalid."""
    order = F.when(F.col("signal_type") == signal_type, F.struct("_t", "signal_id"))
    return F.max_by(F.get_json_object("attributes", f"$.{key}"), order)


def count_attribute(signal_type: str, key: str, alias: str | None = None) -> Column:
    return F.coalesce(latest_attribute(signal_type, key).try_cast("long"), F.lit(0)).alias(alias or key)


def text_attribute(signal_type: str, key: str, alias: str | None = None, default: str = "unknown") -> Column:
    return F.coalesce(latest_attribute(signal_type, key), F.lit(default)).alias(alias or key)


def rule_with_types(rules: DataFrame, types: Sequence[str]) -> DataFrame:
    """The catalogue rows whose required_signals list is exactly ``types``."""
    wanted = F.array(*[F.lit(t) for t in types])
    return rules.filter(F.col("required_signals") == wanted)


# ---------------------------------------------------------------- ordered correlation

ORDERED_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()), T.StructField("src_ip", T.StringType()),
    T.StructField("first_signal_id", T.LongType()), T.StructField("_a_t", T.LongType()),
    T.StructField("_c_t", T.LongType()),
])


def _chain_picks(types: np.ndarray, t: np.ndarray, home: np.ndarray, stages: list, w: int):
    """Stage chains of one (rule, host, bucket) whose rows are sorted by time: for each
    first-stage signal in the home bucket, pick per next stage the earliest signal of
    that type at or after the previous pick, skipping signals already picked (only picks
    at the current time can collide). Vectorised over all chain heads; returns the
    positions of the heads that complete within ``w`` and their completion times."""
    heads = np.flatnonzero((types == stages[0]) & home)
    if not len(heads):
        return heads, heads
    times = {k: t[types == k] for k in set(stages)}
    a_t = t[heads]
    picks = [a_t]
    cur = a_t.copy()
    ok = np.ones(len(a_t), dtype=bool)
    for j in range(1, len(stages)):
        arr = times[stages[j]]
        taken = np.zeros(len(a_t), dtype=np.int64)
        for i in range(j):
            if stages[i] == stages[j]:
                taken += (picks[i] == cur)
        idx = np.searchsorted(arr, cur, side="left") + taken
        ok &= idx < len(arr)
        nxt = arr[np.minimum(idx, len(arr) - 1)] if len(arr) else cur
        picks.append(nxt)
        cur = nxt
    ok &= (cur - a_t) <= w
    return heads[ok], cur[ok]


def _chains(pdf: pd.DataFrame) -> pd.DataFrame:
    """Chains of every (rule, host, bucket) in ``pdf``: one sort, then each group is
    solved on slices of plain arrays."""
    group = pd.factorize(pd.MultiIndex.from_frame(pdf[["rule_id", "src_ip", BUCKET]]))[0]
    t_all = pdf["_t"].to_numpy(dtype=np.int64)
    order = np.lexsort((t_all, group))
    group, t = group[order], t_all[order]
    types = pdf["signal_type"].to_numpy(dtype=object)[order]
    home = pdf[HOME].to_numpy(dtype=bool)[order]
    stages_col, w_col = pdf["_stages"].to_numpy()[order], pdf["_w_us"].to_numpy(dtype=np.int64)[order]
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(group)]
    rows, done = [], []
    for s, e in zip(starts, ends):
        at, ct = _chain_picks(types[s:e], t[s:e], home[s:e], list(stages_col[s]), int(w_col[s]))
        rows.append(order[s + at])
        done.append(ct)
    rows = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int64)
    done = np.concatenate(done) if done else np.zeros(0, dtype=np.int64)
    return pd.DataFrame({
        "rule_id": pdf["rule_id"].to_numpy()[rows], "src_ip": pdf["src_ip"].to_numpy()[rows],
        "first_signal_id": pdf["signal_id"].to_numpy(dtype=np.int64)[rows], "_a_t": t_all[rows],
        "_c_t": done.astype(np.int64)})


# Ordered chains are solved per group of this many spans, so each Python call gets many
# chain heads; the group's look-ahead is the first span of the next group.
ORDERED_GROUP_SPANS = 64


def _with_lookahead(df: DataFrame, spans: int) -> DataFrame:
    """Rows in their own group of ``spans`` spans (``_home``); rows in the first span of
    a group are also copied into the previous group as look-ahead context."""
    g, g_len = span_bucket("_t", spans), F.greatest(F.col("_w_us"), F.lit(1)) * spans
    copies = F.array(F.struct(g.alias(BUCKET), F.lit(True).alias(HOME)),
                     F.struct((g - 1).alias(BUCKET), F.lit(False).alias(HOME)))
    first_span = (F.col("_t") - g * g_len) <= F.col("_w_us")
    copies = F.filter(copies, lambda c: c[HOME] | first_span)
    return df.withColumn("_copy", F.explode(copies)).select("*", "_copy.*").drop("_copy")


def correlate_ordered(signals: DataFrame, rules: DataFrame) -> DataFrame:
    """Chains that follow a rule's stage order (required_signals in list order) within W
    of the first stage. Each (rule, host, group of spans) holds its own rows plus the
    next group's first span as look-ahead and is solved with sorted-array searches."""
    tagged = signals_for_rules(signals, rules)
    rows = _with_lookahead(tagged.select("rule_id", "src_ip", "signal_id", "signal_type", "_t", "_w_us",
                                         "_stages"), ORDERED_GROUP_SPANS)
    # Ship the group function by value so Python workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = apply_per_slot(rows, ["rule_id", "src_ip", BUCKET], _chains, ORDERED_SCHEMA)
    return out.select("rule_id", "src_ip", "first_signal_id",
                      F.timestamp_micros("_a_t").alias("first_signal_time"),
                      F.timestamp_micros("_c_t").alias("completed_at"))


# ---------------------------------------------------------------- detection table

def detection_id(rule_id: str = "rule_id", src_ip: str = "src_ip", first: str = "first_signal_time") -> Column:
    """Stable text id of an incident from (rule, host, first signal time) only."""
    key = F.concat_ws("|", F.col(rule_id), F.coalesce(F.col(src_ip), F.lit("")), micros(first).cast("string"))
    return F.sha2(key, 256)


DETECTION_COLUMNS = ["detection_id", "rule_id", "src_ip", "detection_type", "severity", "confidence", "detected_at",
                     "first_signal_time", "signal_count", "evidence_ids"]


def detection_table(signals: DataFrame, rules: DataFrame, entity: Sequence[str] = ("src_ip",)) -> DataFrame:
    """Rolling detections with their evidence signal ids and a stable detection id.
    Extra ``entity`` columns beyond src_ip split the correlation further and are kept."""
    det = correlate_rolling(signals, rules, entity=entity,
                            extracts=[F.array_sort(F.collect_set("signal_id")).alias("evidence_ids")])
    extra = [c for c in entity if c != "src_ip"]
    return det.withColumn("detection_id", detection_id()).select(*DETECTION_COLUMNS, *extra)
