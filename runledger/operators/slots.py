"""How many intervals are open at once: a sweep over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.session import LineageCutter

CHUNK_S = 300
HOUR_S = 3600


def open_levels(intervals: DataFrame, start_col: str, end_col: str, chunk_s: int = CHUNK_S) -> DataFrame:
    """Stretches of time with the number of intervals that are open throughout: ``from_us``, ``to_us``, ``level``.

    An interval is open from its start until just before its end; one without
    a positive length, or with a null end, is never open. Starts and ends at
    the same microsecond are added up first. A running sum then goes through
    each chunk of ``chunk_s`` seconds, on top of what earlier chunks leave
    open, so no task holds all events. Stretches are cut where chunks begin.
    """
    width = chunk_s * 1_000_000
    ends = F.array(F.struct(F.unix_micros(start_col).alias("at"), F.lit(1).alias("change")),
                   F.struct(F.unix_micros(end_col).alias("at"), F.lit(-1).alias("change")))
    events = intervals.where(F.col(end_col) > F.col(start_col)).select(F.inline(ends)).groupBy("at").agg(
        F.sum("change").alias("change"))
    events = LineageCutter(intervals.sparkSession, "open_levels").cut(events)  # read three times below
    chunk = F.floor(F.col("at") / width)
    chunks = events.agg(F.min(chunk).alias("a"), F.max(chunk).alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("chunk"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)  # one row a chunk
    opening = (chunks.join(events.groupBy(chunk.alias("chunk")).agg(F.sum("change").alias("change")), "chunk", "left")
               .select("chunk", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change")))
    steps = events.select(chunk.alias("chunk"), "at", "change").unionByName(
        opening.select("chunk", (F.col("chunk") * width).alias("at"), "change"))
    steps = steps.groupBy("chunk", "at").agg(F.sum("change").alias("change"))
    ordered = Window.partitionBy("chunk").orderBy("at")
    return steps.select(F.col("at").alias("from_us"),
                        F.coalesce(F.lead("at").over(ordered), (F.col("chunk") + 1) * width).alias("to_us"),
                        F.sum("change").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("level"))


def usage_by_hour(levels: DataFrame, limit: int) -> DataFrame:
    """Per UTC hour with an open interval: open seconds, the peak, and seconds with ``limit`` or more open."""
    span = F.col("to_us") - F.col("from_us")
    hour = F.timestamp_seconds(F.floor(F.col("from_us") / (HOUR_S * 1_000_000)) * HOUR_S)
    return levels.where(F.col("level") > 0).groupBy(hour.alias("hour_start")).agg(
        (F.sum(span * F.col("level")) / 1e6).alias("busy_s"), F.max("level").alias("peak"),
        (F.sum(F.when(F.col("level") >= limit, span).otherwise(0)) / 1e6).alias("full_s"))
