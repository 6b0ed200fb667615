"""Column expressions shared by the network signals.

All of them are native Catalyst expressions, so they stay inside whole-stage codegen and
are pushed into Parquet scans where Spark can.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text prefixes of internal addresses. Only these literal prefixes count (172.16. is not
# widened to 172.16.0.0/12).
INTERNAL_PREFIXES = ("10.", "172.16.", "192.168.")

# Administrative ports and their service labels.
SERVICE_LABELS = {22: "SSH", 445: "SMB", 3389: "RDP", 5985: "WinRM", 5986: "WinRM-HTTPS"}

# MIME types of executable or script downloads.
RISKY_MIME_TYPES = (
    "application/x-dosexec",
    "application/x-msdownload",
    "application/x-executable",
    "application/x-sh",
    "application/javascript",
    "text/x-powershell",
)

# File name endings of executable or script downloads (case-sensitive).
RISKY_EXTENSIONS = (".exe", ".dll", ".scr", ".ps1", ".bat", ".cmd", ".vbs", ".js")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(primary: str = "event_time", alias: str = "ts") -> Column:
    """Event time of a row: ``event_time``, else its alias column ``ts``."""
    return F.coalesce(F.col(primary), F.col(alias))


def starts_with_any(c: str | Column, prefixes: Sequence[str]) -> Column:
    """True when the text starts with one of ``prefixes``; null text gives null."""
    c = col(c)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])


def is_internal(ip: str | Column) -> Column:
    """Internal address test; null gives null, which fails every filter."""
    return starts_with_any(ip, INTERNAL_PREFIXES)


def is_external(ip: str | Column) -> Column:
    """A non-null address that is not internal."""
    ip = col(ip)
    return ip.isNotNull() & ~is_internal(ip)


def internal_flag(ip: str | Column) -> Column:
    """Internal test as a strict boolean: null address gives false."""
    return F.coalesce(is_internal(ip), F.lit(False))


def ladder(value: Column, steps: Sequence[tuple[str, object, str]], default: str) -> Column:
    """Ordered CASE: the first ``(op, threshold, label)`` that holds wins, else ``default``.

    ``op`` is one of ``>``, ``>=``, ``==``.
    """
    ops = {">": lambda v, t: v > t, ">=": lambda v, t: v >= t, "==": lambda v, t: v == t}
    expr = None
    for op, threshold, label in steps:
        cond = ops[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def service_label(port: str | Column) -> Column:
    """Label of an administrative port, null for any other port."""
    port = col(port)
    expr = None
    for p, label in SERVICE_LABELS.items():
        expr = F.when(port == p, F.lit(label)) if expr is None else expr.when(port == p, F.lit(label))
    return expr


def peer_name(*cols: str) -> Column:
    """First non-null of the given name columns (host, server name, address)."""
    return F.coalesce(*[F.col(c) for c in (cols or ("host", "server_name", "dest_ip"))])


def risky_file(mime: str = "mime_type", filename: str = "filename") -> Column:
    """Executable or script file by MIME type or by file name ending; nulls give false."""
    by_mime = F.col(mime).isin(*RISKY_MIME_TYPES)
    by_name = reduce(lambda a, b: a | b, [F.col(filename).endswith(e) for e in RISKY_EXTENSIONS])
    return F.coalesce(by_mime, F.lit(False)) | F.coalesce(by_name, F.lit(False))


def backup_role(role: str = "dest_role") -> Column:
    """Destination role names backup or snapshot infrastructure (as stored, case-sensitive)."""
    return F.col(role).contains("backup") | F.col(role).contains("snapshot")


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in code-point order."""
    return F.array_join(F.array_sort(values), sep)


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (time-zone independent)."""
    return F.unix_micros(col(c))


def from_micros(c: str | Column) -> Column:
    return F.timestamp_micros(col(c))


def hour_start(c: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp, independent of the session time zone."""
    us = micros(c)
    return from_micros(us - F.pmod(us, F.lit(3_600_000_000)))


def utc_hour_of_day(c: str | Column) -> Column:
    us = micros(c)
    return (F.floor(us / F.lit(3_600_000_000)) % 24).cast("int")


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    us = micros(c)
    return F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))
