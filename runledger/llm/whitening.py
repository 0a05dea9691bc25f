"""Whitening of embeddings with distributed block matrices.

Vectors become integers, so that their sums and deviations are exact. Centred
rows form the blocks of a tall matrix; its product with itself gives the
scatter matrix, whose eigenvectors are found locally, and a second product
projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import stage

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
BLOCK_ROWS = 1024
# Blocks whose products are added up in one task.
TASK_BLOCKS = 64
# Components with less than this share of the variance are rounding errors and cannot be scaled to one.
LEAST_SHARE = 1e-12


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components times 64, rounded down, plus a million; unusable vectors are left out."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.coalesce(bad, F.lit(True))
    return embeddings.where(usable).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT).alias("x"))


def row_blocks(vectors: DataFrame) -> DataFrame:
    """Up to 1024 vectors a row: their ``vec_ids`` and components ``x`` as 64-bit integers, and their ``width``."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                widths = np.unique(part.column("x").value_lengths().to_numpy())
                if len(widths) > 1:
                    raise ValueError(f"vectors of different lengths: {widths.tolist()}")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()),
                     pa.array([part.column("x").flatten().to_numpy().tobytes()], pa.binary()),
                     pa.array(widths, pa.int32())], ["vec_ids", "x", "width"])

    return vectors.mapInArrow(gather, "vec_ids binary, x binary, width int")


@dataclass
class Centre:
    """Number of vectors and exact sums of their components."""

    n: int
    sums: list[int]

    def deviations(self, x: bytes) -> np.ndarray:
        """``n * x - sums`` by vector and component; exact, as differences from the rounded mean stay small."""
        middle = [s // self.n for s in self.sums]
        rest = np.array([s - self.n * m for s, m in zip(self.sums, middle)], np.int64)
        return self.n * (np.frombuffer(x, np.int64).reshape(-1, len(self.sums)) - np.array(middle)) - rest


def centre_of(blocks: DataFrame) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, width in zip(batch.column("x"), batch.column("width").to_pylist()):
                rows = np.frombuffer(x.as_buffer(), np.int64).reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width)), pa.array(rows.sum(axis=0)), pa.array(np.full(width, len(rows)))],
                    ["component", "total", "n"])

    found = (blocks.select("x", "width").mapInArrow(add, "component long, total long, n long").groupBy("component")
             .agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.sum("n").alias("n"))
             .orderBy("component").collect())  # one row a component
    if len({r["n"] for r in found}) > 1:
        raise ValueError("vectors of different lengths")
    return Centre(found[0]["n"] if found else 0, [int(r["total"]) for r in found])


def tall_matrix(rows: RDD, width: int) -> BlockMatrix:
    """A matrix of one column of blocks, from numbered blocks of rows; short blocks are filled with zeros."""
    def block(numbered: tuple[int, np.ndarray]) -> tuple:
        number, values = numbered
        filled = np.zeros((BLOCK_ROWS, width))
        filled[:len(values)] = values
        return (number, 0), DenseMatrix(BLOCK_ROWS, width, filled.ravel(order="F"))

    return BlockMatrix(rows.map(block), BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix, blocks: int) -> np.ndarray:
    """The matrix's transpose times the matrix; no task adds up more than a fixed number of blocks."""
    # Python's multiply() has no argument for the number of splits, which Spark's own method takes.
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, blocks // TASK_BLOCKS + 1)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal components, scaled so that each has a variance of one.

    ``embeddings`` has ``vec_id`` and ``embedding``; vectors that are null,
    empty or hold null or non-finite entries are left out, vectors of
    different lengths are an error, and repeated rows count each. Returns a row
    for each vector and component (numbered from 1 by falling variance):
    ``vec_id``, ``component``, ``n``, ``deviation`` (sum of squares of ``n * x``
    less the sums, exact), ``whitened``, ``explained`` (share of the variance)
    and ``identity_error`` (how far the covariance of the result is from the
    identity). Components without variance are left out, so equal vectors or an
    empty table give no rows. The covariance matrix must fit in memory.
    """
    spark = embeddings.sparkSession
    blocks = stage(row_blocks(integer_vectors(embeddings)), "vector-blocks")
    centre, count = centre_of(blocks), blocks.count()
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if not centre.n:
        return spark.createDataFrame([], schema)
    # The stored table is read in the same order each time, so the numbers of its blocks stay the same.
    numbered = blocks.select("vec_ids", "x").rdd.zipWithIndex()
    centred = tall_matrix(numbered.map(lambda r: (r[1], centre.deviations(r[0]["x"]) / centre.n)), len(centre.sums))
    covariance = scatter(centred, count) / centre.n
    values, vectors = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_SHARE * np.trace(covariance)]
    if not kept:
        return spark.createDataFrame([], schema)
    weights = vectors[:, kept] / np.sqrt(values[kept])
    whitening = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(*weights.shape, weights.ravel(order="F")))], 1), *weights.shape)
    projected = stage(spark.createDataFrame(
        centred.multiply(whitening).blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes()))),
        "block long, whitened binary"), "whitened-blocks")
    result = tall_matrix(projected.rdd.map(lambda r: (r["block"], np.frombuffer(r["whitened"]).reshape(-1, len(kept)))),
                         len(kept))
    error = float(np.abs(scatter(result, count) / centre.n - np.eye(len(kept))).max())
    explained = values[kept] / np.trace(covariance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, whitened in zip(*(batch.column(c).to_pylist() for c in ("vec_ids", "x", "whitened"))):
                ids, off = np.frombuffer(ids, np.int64), centre.deviations(x)
                exact = off if np.square(off.astype(float)).sum(axis=1).max() < 2 ** 62 else off.astype(object)
                squares = [Decimal(int(v)) for v in (exact ** 2).sum(axis=1)]
                n, k = len(ids), len(kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                     pa.array(np.full(n * k, centre.n)), pa.array(squares, pa.decimal128(38, 0)).take(
                         pa.array(np.repeat(np.arange(n), k))),
                     pa.array(np.frombuffer(whitened)[:n * k]), pa.array(np.tile(explained, n)),
                     pa.array(np.full(n * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    sources = spark.createDataFrame(numbered.map(lambda r: (r[1], r[0]["vec_ids"], r[0]["x"])),
                                    "block long, vec_ids binary, x binary")
    return sources.join(projected, "block").select("vec_ids", "x", "whitened").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whiten all embeddings; a deviation that passes 64 bits is null."""
    found = whiten(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
