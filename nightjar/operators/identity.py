"""Identity analytics: vendor login logs mapped to one event schema, then login pairs,
impossible travel and risky logins.

The four normalisers are projections over nested columns (no Python). Consecutive
logins of a user are paired with a time-bucketed ``lag`` so that a service account that
logs in all the time is spread over its buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.operators.sequence import attach_previous, time_bucket

EVENT_TYPE = "identity_authentication"
EARTH_RADIUS_KM = 6371.0
# Impossible travel: at least this far apart and at least this fast.
MIN_DISTANCE_KM = 750.0
MIN_SPEED_KMH = 900.0
# Risk level names of the cloud directory and their scores.
ENTRA_RISK_SCORES = {"none": 0, "low": 15, "medium": 55, "high": 90}
# Risky login context: values of each field that make a login risky.
RISKY_MIN_SCORE = 70
RISKY_MFA = ("not_challenged", "failed", "bypassed")
RISKY_DEVICE = ("unknown", "unmanaged")
RISKY_ASN = ("anonymous_proxy", "hosting_provider", "suspicious")
# Default domain of directory accounts logged without one.
AD_DEFAULT_DOMAIN = "@example.com"
PAIR_BUCKET_S = 86_400

# Columns of impossible-travel detections.
TRAVEL_COLUMNS = ["detection_type", "severity", "user_id", "previous_source", "current_source", "previous_city",
                  "current_city", "previous_time", "current_time", "elapsed_minutes", "distance_km", "speed_kmh",
                  "current_ip", "mfa_result", "device_trust", "asn_reputation", "risk_score"]
COLUMNS = ["event_ref", "event_time", "event_type", "source_system", "user_id", "src_ip", "city", "country",
           "latitude", "longitude", "auth_result", "mfa_result", "device_trust", "asn_reputation", "risk_score"]


def _common(ref: Column, time: Column, source: str, user: Column, ip: Column, city: Column, country: Column,
            lat: Column, lon: Column, auth: Column, mfa: Column, device: Column, asn: Column,
            risk: Column) -> list[Column]:
    return [ref.cast("string").alias("event_ref"), time.alias("event_time"), F.lit(EVENT_TYPE).alias("event_type"),
            F.lit(source).alias("source_system"), F.lower(user).alias("user_id"), ip.alias("src_ip"),
            city.alias("city"), country.alias("country"), lat.cast("double").alias("latitude"),
            lon.cast("double").alias("longitude"), auth.alias("auth_result"), mfa.alias("mfa_result"),
            device.alias("device_trust"), asn.alias("asn_reputation"), risk.cast("int").alias("risk_score")]


def _success(cond: Column) -> Column:
    return F.when(cond, "success").otherwise("failure")


def normalize_entra(df: DataFrame) -> DataFrame:
    risk = F.coalesce(F.create_map(*[x for k, v in ENTRA_RISK_SCORES.items() for x in (F.lit(k), F.lit(v))])
                      [F.col("riskLevelAggregated")], F.lit(0))
    trust = F.col("deviceDetail.trustType")
    return df.select(*_common(
        F.col("id"), F.col("createdDateTime"), "entra_id", F.col("userPrincipalName"), F.col("ipAddress"),
        F.col("location.city"), F.col("location.countryOrRegion"), F.col("location.geoCoordinates.latitude"),
        F.col("location.geoCoordinates.longitude"), _success(F.col("status.errorCode") == 0),
        F.when(F.col("conditionalAccessStatus") == "success", "passed").otherwise("unknown"),
        F.when(trust.isNotNull() & (trust != ""), "managed").otherwise("unknown"),
        F.lit("business_isp"), risk))


def normalize_okta(df: DataFrame) -> DataFrame:
    score = F.col("debugContext.debugData.riskScore")
    whole = F.trim(score).rlike(r"^[+-]?[0-9]+$")
    risk = F.coalesce(F.when(whole, F.trim(score).try_cast("int")), F.lit(0))
    asn = F.when(F.lower(F.col("securityContext.asOrg")).contains("hosting"), "hosting_provider").otherwise("unknown")
    geo = "client.geographicalContext"
    return df.select(*_common(
        F.col("uuid"), F.col("published"), "okta", F.col("actor.alternateId"), F.col("client.ipAddress"),
        F.col(f"{geo}.city"), F.col(f"{geo}.country"), F.col(f"{geo}.geolocation.lat"),
        F.col(f"{geo}.geolocation.lon"), _success(F.col("outcome.result") == "SUCCESS"),
        F.lit("not_challenged"), F.lit("unknown"), asn, risk))


def normalize_vpn(df: DataFrame) -> DataFrame:
    unknown = F.lit("unknown")
    return df.select(*_common(
        F.col("session_id"), F.col("timestamp"), "vpn", F.col("username"), F.col("remote_ip"), F.col("geo_city"),
        F.col("geo_country"), F.col("geo_lat"), F.col("geo_lon"), _success(F.col("result") == "allow"),
        F.coalesce(F.col("mfa"), unknown), F.coalesce(F.col("device_posture"), unknown),
        F.coalesce(F.col("asn_reputation"), unknown), F.coalesce(F.col("risk"), F.lit(0))))


def normalize_ad(df: DataFrame) -> DataFrame:
    name = F.col("TargetUserName")
    user = F.when(name.contains("@"), name).otherwise(F.concat(name, F.lit(AD_DEFAULT_DOMAIN)))
    return df.select(*_common(
        F.col("record_id"), F.col("TimeCreated"), "active_directory", user, F.col("IpAddress"), F.col("geo.city"),
        F.col("geo.country"), F.col("geo.lat"), F.col("geo.lon"), _success(F.col("Status") == "0x0"),
        F.lit("not_applicable"), F.lit("managed"), F.lit("internal"), F.lit(5)))


def normalize_identity(entra: DataFrame, okta: DataFrame, vpn: DataFrame, ad: DataFrame) -> DataFrame:
    """Union of the four normalised sources; every row is kept."""
    return (normalize_entra(entra).unionByName(normalize_okta(okta))
            .unionByName(normalize_vpn(vpn)).unionByName(normalize_ad(ad)))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (atan2 form); null if any coordinate is null."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def risky(prefix: str = "") -> Column:
    """Login context that makes a login risky."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return ((c("risk_score") >= RISKY_MIN_SCORE) | c("mfa_result").isin(*RISKY_MFA) |
            c("device_trust").isin(*RISKY_DEVICE) | c("asn_reputation").isin(*RISKY_ASN))


def successful(events: DataFrame) -> DataFrame:
    return events.filter(F.col("auth_result") == "success")


def login_pairs(events: DataFrame) -> DataFrame:
    """Each successful login with the user's previous one (order: time, source, ref),
    with elapsed minutes, distance and implied speed; unrounded."""
    ok = successful(events)
    keep = ["event_time", "source_system", "event_ref", "city", "latitude", "longitude"]
    pairs = attach_previous(ok, ["user_id"], ["event_time", "source_system", "event_ref"], keep,
                            time_bucket("event_time", PAIR_BUCKET_S), out="prev")
    pairs = pairs.filter(F.col("prev").isNotNull())
    elapsed_us = F.unix_micros("event_time") - F.unix_micros(F.col("prev.event_time"))
    minutes = elapsed_us.cast("double") / 60_000_000
    dist = haversine_km(F.col("prev.latitude"), F.col("prev.longitude"), F.col("latitude"), F.col("longitude"))
    speed = F.when(elapsed_us != 0, dist / (elapsed_us.cast("double") / 3_600_000_000))
    return pairs.select("*", minutes.alias("elapsed_minutes"), dist.alias("distance_km"), speed.alias("speed_kmh"))


def login_pair_rows(events: DataFrame) -> DataFrame:
    return login_pairs(events).select(
        "user_id", F.col("prev.event_time").alias("previous_time"), F.col("event_time").alias("current_time"),
        F.col("prev.source_system").alias("previous_source"), F.col("source_system").alias("current_source"),
        "elapsed_minutes", "distance_km", "speed_kmh")


def impossible_travel(events: DataFrame) -> DataFrame:
    """Consecutive successful logins too far apart for the time between them."""
    p = login_pairs(events)
    p = p.filter((F.col("elapsed_minutes") > 0) & (F.col("distance_km") >= MIN_DISTANCE_KM) &
                 (F.col("speed_kmh") >= MIN_SPEED_KMH))
    sev = F.when(risky(), "CRITICAL").otherwise("HIGH")
    return p.select(
        F.lit("IMPOSSIBLE_TRAVEL_IDENTITY_COMPROMISE").alias("detection_type"), sev.alias("severity"), "user_id",
        F.col("prev.source_system").alias("previous_source"), F.col("source_system").alias("current_source"),
        F.col("prev.city").alias("previous_city"), F.col("city").alias("current_city"),
        F.col("prev.event_time").alias("previous_time"), F.col("event_time").alias("current_time"),
        F.round("elapsed_minutes", 1).alias("elapsed_minutes"), F.round("distance_km", 1).alias("distance_km"),
        F.round("speed_kmh", 1).alias("speed_kmh"), F.col("src_ip").alias("current_ip"), "mfa_result",
        "device_trust", "asn_reputation", "risk_score")


def risky_logins(events: DataFrame) -> DataFrame:
    """Successful logins made in a risky context; every such row is kept."""
    return successful(events).filter(risky()).select(
        "event_ref", "event_time", "source_system", "user_id", "src_ip", "risk_score", "mfa_result",
        "device_trust", "asn_reputation")
