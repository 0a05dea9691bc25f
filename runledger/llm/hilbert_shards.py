"""Sharding along a Hilbert curve over several metadata columns.

Rows close to each other in all chosen columns get close positions on the
curve. Sorting by position and cutting the order into runs gives shards whose
files cover narrow ranges of every column, so readers can skip most of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from runledger.llm.storage import read_documents, stage
from runledger.session import fresh_location

BITS = 8


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (rows of ``cells``), each coordinate below 2**bits.

    Coordinates are first turned into the curve's transposed form by undoing
    the rotations from the coarsest bit down, then Gray-decoded and interleaved.
    """
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for d in range(dims):
            high = (x[d] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> level) & 1)
    return index


def text_order(name: str) -> Column:
    """A string column as a measure, ordered by its whole values, null like an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_cuts(values: DataFrame, parts: int) -> list[str]:
    """The strings that cut all ``values`` (one column, ``value``, without nulls), once sorted, into equal ``parts``.

    Distinct strings are counted, sorted in ranges and given the number of
    rows before them, so only the cut points themselves, fewer than ``parts``,
    leave the executors.
    """
    counts = stage(values.groupBy("value").count().repartitionByRange("value")
                   .withColumn("run", F.spark_partition_id()), "text-counts")
    runs = counts.groupBy("run").agg(F.sum("count").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("run", before.alias("run_start"))  # one row per range
    total = runs.agg(F.sum("n")).first()[0] or 0
    upto = F.sum("count").over(Window.partitionBy("run").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("upto", upto).join(F.broadcast(starts), "run").select(
        "value", (F.col("run_start") + F.col("upto")).alias("stop"), "count")

    def cuts_before(place: str) -> Column:
        """How many of the cuts, at i * total / parts for i from 0 on, lie before a place."""
        return F.expr(f"({place} * {parts}L + {total - 1}L) div {max(total, 1)}L")

    found = placed.withColumn("start", F.col("stop") - F.col("count")).where(
        F.greatest(cuts_before("start"), F.lit(1)) < cuts_before("stop"))
    return sorted(row["value"] for row in found.select("value").collect())


def curve_position(docs: DataFrame, measures: Sequence[Column], bits: int = BITS) -> Column:
    """Column with each row's position on the curve.

    Every measure is a string or a number, null counting as the lowest, and is
    quantised by its own quantiles (at most 2**bits - 1 cut points each), so
    that uneven columns still use the whole curve. The quantiles come from all
    rows; those of numbers are approximate, those of strings exact.
    """
    names = [f"m{i}" for i in range(len(measures))]
    kinds = docs.select(*[m.alias(n) for m, n in zip(measures, names)]).schema
    texts = [n for n in names if kinds[n].dataType == StringType()]
    whole = {n: F.coalesce(m, F.lit("")) if n in texts else F.coalesce(m.cast("double"), F.lit(float("-inf")))
             for m, n in zip(measures, names)}
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = {}
    if len(texts) < len(names):
        found = docs.agg(*[F.percentile_approx(whole[n], share, 10_000).alias(n) for n in names
                           if n not in texts]).first().asDict()
    for n in texts:
        found[n] = text_cuts(docs.select(whole[n].alias("value")), 1 << bits)
    cuts = [np.array(sorted(set(found[n] or [])), object if n in texts else float) for n in names]

    @F.pandas_udf("long")
    def position(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            cells = [np.searchsorted(c, v.to_numpy(), "right") for c, v in zip(cuts, columns)]
            yield pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return position(*whole.values())


def write_shards(docs: DataFrame, measures: Sequence[Column], location: str, shards: int,
                 bits: int = BITS) -> DataFrame:
    """Write ``docs`` under ``location`` as ``shards`` folders of curve-ordered files; return the rows written.

    ``docs`` needs a ``doc_id``, which breaks ties on the curve. The returned
    table has all columns plus ``shard`` and ``slot`` (position within the
    shard, from 0); input columns of these names are replaced. Shards differ
    by at most one row. With fewer rows than shards some shards stay empty;
    an empty table gives no rows.
    """
    docs = docs.drop("shard", "slot", "curve_at")
    order = [F.col("curve_at"), F.col("doc_id")]
    ordered = (docs.withColumn("curve_at", curve_position(docs, measures, bits))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("curve_at", F.monotonically_increasing_id()))
    runs = stage(ordered, "curve-runs")  # curve_at is now the sorted run's number and the place in it
    run, place = F.shiftright("curve_at", 33), F.col("curve_at").bitwiseAND((1 << 33) - 1)
    sizes = runs.groupBy(run.alias("run")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("run", before.alias("run_start"))  # one row per sorted run
    total = runs.count()
    rank = F.col("run_start") + place
    placed = (runs.withColumn("run", run).join(starts, "run").withColumn("rank", rank)
              .withColumn("shard", F.expr(f"int(rank * {shards} div {max(total, 1)})"))
              .withColumn("slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}"))
              .drop("run", "run_start", "rank", "curve_at"))
    placed.write.option("compression", "zstd").partitionBy("shard").parquet(location)
    return docs.sparkSession.read.schema(placed.schema).parquet(location)


def metadata_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard all documents by language, source and length, and list where each one went."""
    docs = read_documents(spark, root)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    measures = [text_order("lang"), text_order("source"), size]
    written = write_shards(docs, measures, fresh_location(spark, "shards"), shards)
    return written.select(
        "doc_id", (size + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
