"""Operators: signals, features, correlation and identity analytics over DataFrames."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Plain SQL stating what query ``name`` returns, over views named like the tables.

    The SQL is a brute-force statement of the result (windows as cross products,
    look-backs as window functions) used to test the Spark plans; it is not how the
    jobs compute."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
