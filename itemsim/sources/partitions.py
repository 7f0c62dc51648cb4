"""Day-partition scans of ``stat_date``-keyed tables.

Dates are ``yyyyMMdd`` numbers.  Bounds are computed on the driver and passed
as literals so that Spark prunes partitions (partitioned tables) or row groups
(Parquet statistics) before reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_stat_date(value: int) -> _dt.date:
    """``20240614`` -> ``date(2024, 6, 14)``; raises on anything else."""
    text = str(int(value))
    if len(text) != 8:
        raise ValueError(f"stat_date must be yyyyMMdd, got {value!r}")
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def format_stat_date(day: _dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def shift_stat_date(as_of: int, days: int) -> int:
    """Calendar arithmetic on ``yyyyMMdd`` numbers: ``shift_stat_date(20240601, -1) == 20240531``."""
    return format_stat_date(parse_stat_date(as_of) + _dt.timedelta(days=days))


def yesterday() -> int:
    """The default ``as_of``: yesterday's date as a ``yyyyMMdd`` number."""
    return format_stat_date(_dt.date.today() - _dt.timedelta(days=1))


def stat_date_of(date_col: Column, days_back: int = 0) -> Column:
    """Column form: ``yyyyMMdd`` partition key of a date column minus ``days_back`` days."""
    return F.date_format(F.date_sub(date_col, days_back), "yyyyMMdd").cast("long")


def scan_snapshot(table: DataFrame, as_of: int, date_col: str = "stat_date") -> DataFrame:
    """One day's snapshot of a dimension table: ``stat_date = as_of``."""
    parse_stat_date(as_of)
    return table.where(F.col(date_col) == F.lit(int(as_of)))


def scan_history(table: DataFrame, as_of: int, date_col: str = "stat_date") -> DataFrame:
    """Every partition up to and including ``as_of``, with no lower bound."""
    parse_stat_date(as_of)
    return table.where(F.col(date_col) <= F.lit(int(as_of)))


def scan_lookback(table: DataFrame, as_of: int, days: int = 7, start: int | None = None,
                  date_col: str = "stat_date") -> DataFrame:
    """Partitions ``as_of - days`` .. ``as_of`` inclusive (``days + 1`` of them).

    ``start`` overrides the lower bound with an explicit ``yyyyMMdd`` day.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    lo = int(start) if start is not None else shift_stat_date(as_of, -days)
    parse_stat_date(lo)
    return table.where(F.col(date_col).between(F.lit(lo), F.lit(int(as_of))))
