"""What an analyst needs beside a detection: evidence, advice, the machine and who was using it.

Address leases say which user held an address when. They are joined by address and UTC day,
each lease once for every day that it touches, so no task sorts the whole history of an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.network import micros
from nightjar.operators import correlate as C
from nightjar.operators.reports import MAX_BROADCAST_ASSETS, attack_techniques

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
CASE_COLUMNS = ["rule_id", "src_ip", "detected_at", "first_signal_time", "signal_count", "detection_type", "severity", "confidence",
                "evidence", "attack_tactic", "attack_techniques", "recommended_actions", "false_positive_considerations",
                "hostname", "role", "criticality", "owner_team", "user_name"]
TRAVEL_KEYS = ["user_id", "current_time", "current_ip", "login_severity"]


def numbered(first_us: Column, last_us: Column, length_us: int) -> Column:
    """Numbers of the stretches of ``length_us`` that [first, last] touches."""
    return F.sequence(F.floor(first_us / length_us), F.floor(last_us / length_us))


def leases_by_day(leases: DataFrame, until_us: int) -> DataFrame:
    """Leases (user in lower case, start and end in microseconds) once for each UTC day that they touch up
    to ``until_us``. A running lease ends after that. One that ends no later than it starts is never valid."""
    rows = leases.select("lease_id", "ip_address", F.lower("user_name").alias("user_name"), micros("lease_start").alias("start_us"),
                         F.coalesce(micros("lease_end"), F.lit(until_us + 1)).alias("end_us"))
    last = F.least(F.col("end_us") - 1, F.lit(until_us))
    return rows.where(F.col("start_us") <= last).withColumn("day", F.explode(numbered(F.col("start_us"), last, DAY_US)))


def latest_us(rows: DataFrame, column: str) -> int:
    return rows.agg(F.max(micros(column))).first()[0] or 0


def with_lease_user(detections: DataFrame, leases: DataFrame) -> DataFrame:
    """``detections`` with ``user_name``: who held ``src_ip`` at ``detected_at``. Of several leases the one that
    started last counts, then the one of the highest id; null where there is none."""
    at = micros("detected_at")
    held = leases_by_day(leases, latest_us(detections, "detected_at"))
    keys = ["rule_id", "src_ip", "detected_at"]
    users = (detections.select(*keys, F.floor(at / DAY_US).alias("day"))
             .join(held.withColumnRenamed("ip_address", "src_ip"), ["src_ip", "day"])
             .where((F.col("start_us") <= at) & (at < F.col("end_us")))
             .groupBy(*keys).agg(F.max_by("user_name", F.struct("start_us", "lease_id")).alias("user_name")))
    return detections.join(users, keys, "left")


def analyst_cases(signals: DataFrame, rules: DataFrame, assets: DataFrame, leases: DataFrame) -> DataFrame:
    """One row per rolling detection over ``signals``, with its evidence, the rule's attack mapping and advice,
    the machine behind the address and its user at that time."""
    evidence = F.array_sort(F.collect_list(F.struct("signal_time", "signal_type", F.col("attributes").alias("severity"))))
    # Of a signal's attributes the evidence shows the severity only.
    signals = C.signals_of_complete_hosts(signals, rules).withColumn("attributes", F.col("severity"))
    found = C.correlate_rolling(signals, rules, extracts=[evidence.alias("evidence")])
    advice = rules.select("rule_id", F.col("mitre_attack.tactic").alias("attack_tactic"), F.array_sort(attack_techniques()).alias("attack_techniques"),
                          "recommended_actions", "false_positive_considerations")
    machines = assets.select(F.col("asset_ip").alias("src_ip"), "hostname", "role", "criticality", "owner_team")
    return (with_lease_user(found, leases).join(C.broadcast_if_small(advice, C.MAX_BROADCAST_RULES), "rule_id")
            .join(C.broadcast_if_small(machines, MAX_BROADCAST_ASSETS), "src_ip", "left").select(*CASE_COLUMNS))


def hourly_signals(signals: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and hour, the signals of that hour and the next: all that an hour after any login in it can hold."""
    hours = F.array(F.floor(F.col("at_us") / HOUR_US), F.floor(F.col("at_us") / HOUR_US) - 1)
    return (signals.withColumn("hour", F.explode(hours)).groupBy(*keys, "hour")
            .agg(F.collect_list(F.struct("at_us", "signal_type")).alias("signals")))


def travel_then_network(travel: DataFrame, leases: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals of a user's addresses within an hour after an impossible-travel login.

    The login's own address counts for the whole hour, a leased one while the lease is valid. Each signal
    counts once for a login and address, however many leases overlap. Signals find their users before they meet
    the logins, so an account with many logins and many leases multiplies only the rows that are returned."""
    logins = (travel.select("user_id", "current_time", "current_ip", F.col("severity").alias("login_severity")).distinct()
              .withColumn("from_us", micros("current_time")).withColumn("hour", F.floor(F.col("from_us") / HOUR_US)))
    seen = signals.select(F.col("src_ip").alias("host_ip"), "signal_id", "signal_type", micros("signal_time").alias("at_us"))
    held = leases_by_day(leases.where("user_name IS NOT NULL"), latest_us(signals, "signal_time")).withColumnRenamed("ip_address", "host_ip")
    leased = (seen.withColumn("day", F.floor(F.col("at_us") / DAY_US)).join(held, ["host_ip", "day"])
              .where("start_us <= at_us AND at_us < end_us").select(F.col("user_name").alias("user_id"), *seen.columns).distinct())
    own = logins.withColumn("host_ip", F.col("current_ip")).join(hourly_signals(seen, ["host_ip"]), ["host_ip", "hour"])
    other = logins.join(hourly_signals(leased, ["user_id", "host_ip"]), ["user_id", "hour"]).where("NOT host_ip <=> current_ip")
    found = own.unionByName(other).withColumn("signals", F.filter(
        "signals", lambda s: (s["at_us"] >= F.col("from_us")) & (s["at_us"] <= F.col("from_us") + HOUR_US)))
    return found.where(F.size("signals") > 0).select(
        *TRAVEL_KEYS, "host_ip", F.size("signals").cast("long").alias("signal_count"),
        F.array_sort(F.array_distinct("signals.signal_type")).alias("signal_types"),
        F.timestamp_micros(F.array_min("signals.at_us")).alias("first_signal_time"))
