"""As-of join: the state that a time-ordered history had at given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_S = 86_400


def as_of(moments: DataFrame, history: DataFrame, keys, at_col: str, order_cols, payload_cols,
          chunk_s: int = CHUNK_S) -> DataFrame:
    """Add to each of ``moments`` the latest row of ``history`` with equal ``keys``, at ``at_col`` or before.

    ``order_cols`` order the history within a key; the first of them is its
    timestamp. The added columns are ``payload_cols`` (null without such a
    row, or where a key or the moment is null). Time is cut into chunks of
    ``chunk_s`` seconds: a window runs within one chunk of a key, and what
    earlier chunks left behind comes from one summary row for each, so a key
    with a large share of all rows is spread over tasks.
    """
    keys, order_cols, payload_cols = list(keys), list(order_cols), list(payload_cols)
    record = F.struct(*order_cols, *[c for c in payload_cols if c not in order_cols])
    moment = F.struct(*[F.col(c) for c in moments.columns])
    past = history.select(*keys, F.unix_micros(order_cols[0]).alias("_at"), F.lit(0).alias("_side"),
                          record.alias("_record"), F.lit(None).cast(moments.schema).alias("_moment"))
    asked = moments.select(*keys, F.unix_micros(at_col).alias("_at"), F.lit(1).alias("_side"),
                           F.lit(None).cast(past.schema["_record"].dataType).alias("_record"), moment.alias("_moment"))
    known = F.lit(True)
    for k in [*keys, "_at"]:
        known &= F.col(k).isNotNull()
    rows = past.where(known).unionByName(asked).withColumn("_chunk", F.floor(F.col("_at") / (chunk_s * 1_000_000)))
    # Records compare by their order columns first, so the greatest so far is the latest.
    so_far = Window.partitionBy(*keys, "_chunk").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn("_found", F.max("_record").over(so_far)).where(F.col("_side") == 1)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(known).groupBy(*keys, "_chunk").agg(F.max("_record").alias("_last"))
               .select(*keys, "_chunk", F.max("_last").over(earlier).alias("_before")).where(F.col("_before").isNotNull()))
    found = F.when(known, F.coalesce("_found", "_before"))
    out = inside.join(carried, [*keys, "_chunk"], "left").withColumn("_found", found)
    return out.select("_moment.*", *[F.col(f"_found.{c}").alias(c) for c in payload_cols])
