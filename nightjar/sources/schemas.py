"""Explicit schemas of every input and output table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NET_EVENTS = _struct(
    ("event_id", L), ("ingest_time", TS), ("event_time", TS), ("ts", TS), ("log_type", S),
    ("src_ip", S), ("dest_ip", S), ("dest_port", I), ("protocol", S), ("service", S),
    ("dest_role", S), ("action", S), ("direction", S), ("is_outbound", B),
    ("bytes_transferred", L), ("bytes_sent", L), ("bytes_received", L), ("connection_count", L),
    ("query", S), ("query_type", S), ("host", S), ("server_name", S), ("domain", S), ("uri", S),
    ("method", S), ("status_code", I), ("filename", S), ("mime_type", S), ("file_source", S),
    ("sha256", S), ("reputation", S), ("first_seen_days", I), ("internal_hosts_contacting", I),
    ("comment", S),
)

SIGNAL_FEED = _struct(
    ("signal_id", L), ("ingest_time", TS), ("signal_type", S), ("src_ip", S), ("dest_ip", S),
    ("dest_port", I), ("severity", S), ("window_start", TS), ("window_end", TS), ("signal_time", TS),
    ("attributes", S),
)

MITRE = _struct(
    ("tactic", S), ("tactic_name", S), ("technique", S), ("name", S),
    ("techniques", T.ArrayType(_struct(("id", S), ("name", S), ("sub_techniques", T.ArrayType(S))))),
)

DETECTION_RULES = _struct(
    ("rule_id", S), ("rule_name", S), ("description", S), ("required_signals", T.ArrayType(S)),
    ("time_window_minutes", I), ("detection_type", S), ("severity", S), ("confidence", S),
    ("mitre_attack", MITRE), ("recommended_actions", T.ArrayType(S)),
    ("false_positive_considerations", T.ArrayType(S)),
)

ALLOW_LIST = _struct(
    ("entry_id", S), ("kind", S), ("ip_prefix", S), ("applies_to", S), ("note", S), ("enabled", B),
)

ASSET_INVENTORY = _struct(
    ("asset_ip", S), ("hostname", S), ("role", S), ("criticality", S), ("owner_team", S), ("site", S),
)

ADDRESS_LEASES = _struct(
    ("lease_id", L), ("ip_address", S), ("user_name", S), ("hostname", S), ("pool", S), ("lease_start", TS), ("lease_end", TS),
)

ENTRA_SIGNINS = _struct(
    ("id", S), ("createdDateTime", TS), ("userPrincipalName", S), ("ipAddress", S),
    ("location", _struct(("city", S), ("countryOrRegion", S),
                         ("geoCoordinates", _struct(("latitude", D), ("longitude", D))))),
    ("status", _struct(("errorCode", L))), ("conditionalAccessStatus", S),
    ("deviceDetail", _struct(("trustType", S))), ("riskDetail", S), ("riskLevelAggregated", S),
)

OKTA_EVENTS = _struct(
    ("uuid", S), ("published", TS), ("actor", _struct(("alternateId", S))),
    ("client", _struct(("ipAddress", S), ("geographicalContext", _struct(
        ("city", S), ("country", S), ("geolocation", _struct(("lat", D), ("lon", D))))))),
    ("outcome", _struct(("result", S))),
    ("debugContext", _struct(("debugData", _struct(("riskScore", S), ("requestId", S))))),
    ("securityContext", _struct(("asOrg", S))),
    ("authenticationContext", _struct(("credentialProvider", S))),
)

VPN_LOGINS = _struct(
    ("session_id", L), ("timestamp", TS), ("username", S), ("remote_ip", S), ("geo_city", S),
    ("geo_country", S), ("geo_lat", D), ("geo_lon", D), ("event", S), ("result", S), ("mfa", S),
    ("device_posture", S), ("asn_reputation", S), ("risk", I),
)

AD_LOGONS = _struct(
    ("record_id", L), ("TimeCreated", TS), ("EventID", I), ("TargetUserName", S),
    ("TargetDomainName", S), ("IpAddress", S), ("WorkstationName", S), ("LogonType", I), ("Status", S),
    ("geo", _struct(("city", S), ("country", S), ("lat", D), ("lon", D))),
)

IDENTITY_EVENT = _struct(
    ("event_ref", S), ("event_time", TS), ("event_type", S), ("source_system", S), ("user_id", S),
    ("src_ip", S), ("city", S), ("country", S), ("latitude", D), ("longitude", D), ("auth_result", S),
    ("mfa_result", S), ("device_trust", S), ("asn_reputation", S), ("risk_score", I),
)

SIGNAL_ENVELOPE = _struct(
    ("signal_type", S), ("src_ip", S), ("dest_ip", S), ("dest_port", I), ("severity", S),
    ("window_start", TS), ("window_end", TS), ("signal_time", TS), ("attributes", S),
)

TABLES = {
    "net_events": NET_EVENTS,
    "signal_feed": SIGNAL_FEED,
    "detection_rules": DETECTION_RULES,
    "allow_list": ALLOW_LIST,
    "asset_inventory": ASSET_INVENTORY,
    "address_leases": ADDRESS_LEASES,
    "entra_signins": ENTRA_SIGNINS,
    "okta_events": OKTA_EVENTS,
    "vpn_logins": VPN_LOGINS,
    "ad_logons": AD_LOGONS,
}
