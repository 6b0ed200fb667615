"""Identity jobs: the four vendor login tables below a folder, normalised and analysed.

Each job takes ``(spark, root)``, the folder holding the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightjar.operators import identity as I
from nightjar.session import run_dir
from nightjar.sources.sinks import write_and_read
from nightjar.sources.tables import read_table


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return I.normalize_identity(*(read_table(spark, root, t)
                                  for t in ("entra_signins", "okta_events", "vpn_logins", "ad_logons")))


def entra_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Cloud directory sign-ins in the common identity event schema."""
    return I.normalize_entra(read_table(spark, root, "entra_signins"))


def okta_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Identity-provider system log records in the common identity event schema."""
    return I.normalize_okta(read_table(spark, root, "okta_events"))


def vpn_normalize(spark: SparkSession, root: str) -> DataFrame:
    """VPN gateway logins in the common identity event schema."""
    return I.normalize_vpn(read_table(spark, root, "vpn_logins"))


def ad_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Domain controller logons in the common identity event schema."""
    return I.normalize_ad(read_table(spark, root, "ad_logons"))


def identity_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The four vendor login sources in one common identity event table, written and read back."""
    return write_and_read(_normalized(spark, root), f"{run_dir(spark, 'identity_normalize')}/logins")


def login_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive successful logins of each user with elapsed time, distance and speed."""
    return I.login_pair_rows(_normalized(spark, root))


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins of one user from places too far apart for the time between them."""
    return I.impossible_travel(_normalized(spark, root))


def risky_logins(spark: SparkSession, root: str) -> DataFrame:
    """Successful logins made in a risky context."""
    return I.risky_logins(_normalized(spark, root))
