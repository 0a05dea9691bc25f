"""Reading one calendar day of a table.

Jobs receive their run date as unpadded year, month and day strings. The day
becomes a half-open timestamp range ``[day, day + 1)`` on the event-time
column, which Catalyst pushes into the Parquet scan as row-group filters; a
predicate such as ``to_date(ts) = day`` would not be pushed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources.tables import read_table


def parse_day(year, month, day) -> dt.date:
    """The date named by year, month and day (strings or ints); invalid dates raise."""
    try:
        return dt.date(int(str(year).strip()), int(str(month).strip()), int(str(day).strip()))
    except (TypeError, ValueError) as exc:
        raise ValueError(f"invalid run date {year!r}-{month!r}-{day!r}") from exc


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def filter_day(df: DataFrame, day: dt.date, ts_col: str) -> DataFrame:
    """Rows whose ``ts_col`` falls on ``day`` (UTC)."""
    lo, hi = day_bounds(day)
    lo_c = F.lit(lo.isoformat(sep=" ")).cast("timestamp")
    hi_c = F.lit(hi.isoformat(sep=" ")).cast("timestamp")
    return df.where((F.col(ts_col) >= lo_c) & (F.col(ts_col) < hi_c))


def read_day(spark: SparkSession, root: str, table: str, year, month, day,
             ts_col: str | None = None, ds_col: str = "ds") -> DataFrame:
    """Read one day of ``table``: by the ``ts_col`` range, or ``ds_col == day`` when no ``ts_col``."""
    d = parse_day(year, month, day)
    df = read_table(spark, root, table)
    if ts_col:
        return filter_day(df, d, ts_col)
    return df.where(F.col(ds_col) == F.lit(d))
