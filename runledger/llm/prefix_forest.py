"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a string of sign bits and keeps the vectors
sorted by it. A query descends to its longest matching prefix in all trees and
ascends them together, one bit at a time, until their matches hold enough
candidates. How many are enough is measured against an exact search for a
sample of the queries. Where that is more than the whole table, because the
trees find the same rows again, a query takes every row once, from one tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.storage import stage
from runledger.llm.text_arrays import mix

TREES = 10
STRING_BITS = 32
# The levels at which trees are entered; counts of all prefixes this long fit in memory (TREES * 2**TOP_BITS).
TOP_BITS = 12
# Rows that one task should hold of one tree.
SEGMENT_ROWS = 20_000
RECALL = 0.95
SAMPLED_QUERIES = 100
# Inner products that one matrix product computes at most, unless a single query has more candidates.
PRODUCTS = 4 << 20


def matrix(vectors) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def strings(vectors: np.ndarray, largest: float, query: bool) -> np.ndarray:
    """Sign-bit strings by tree (rows) and vector (columns).

    Vectors get one more component that brings all to the largest norm, and
    queries a zero there, so that a small angle means a large inner product.
    """
    norms = (vectors ** 2).sum(axis=1)
    extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(largest - norms, 0))
    padded = np.column_stack((vectors, extra))
    found = []
    for tree in range(TREES):
        planes = np.random.default_rng(tree).standard_normal((padded.shape[1], STRING_BITS))
        found.append(((padded @ planes) > 0) @ (1 << np.arange(STRING_BITS - 1, -1, -1, dtype=np.int64)))
    return np.stack(found)


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: no null, non-finite or missing components, and not all zeros."""
    parts = F.col("embedding").cast("array<double>")
    sound = (F.size(parts) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.array(x) + 0.0).tobytes() for x in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return table.where(F.coalesce(sound, F.lit(False))).select("vec_id", parts.alias("embedding")).mapInArrow(
        pack, "vec_id long, vector binary")


def best(rows: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(rows: DataFrame, queries: np.ndarray, k: int) -> pd.DataFrame:
    """Nearest rows of a few queries by comparing them with all rows, in blocks."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = queries @ matrix(batch.column("vector").to_pylist()).T
            top = np.argsort(-score, axis=1)[:, :k]
            query = np.repeat(np.arange(len(queries)), top.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(score[query, top.ravel()]), *[batch.column(c).take(pa.array(top.ravel()))
                                                                         for c in ("vec_id", "vector")]],
                ["query", "score", "vec_id", "vector"])

    found = rows.mapInArrow(compare, "query long, score double, vec_id long, vector binary")
    return best(found, k, "query").toPandas()


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, repeats: int) -> pd.DataFrame:
    """The ``k`` nearest of ``vectors`` for each query, by its position; no id occurs more than ``repeats`` times."""
    rough = queries @ vectors.T
    least = np.full(len(queries), -np.inf)
    if len(vectors) > k * repeats:
        # A matrix product rounds differently, so whatever comes close is scored again.
        slack = (4 * queries.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1)
                 * np.linalg.norm(vectors, axis=1).max())
        least = np.partition(rough, -k * repeats, axis=1)[:, -k * repeats] - slack
    which, at = np.nonzero(~(rough < least[:, None]))
    found = pd.DataFrame({"query": which, "vec_id": ids[at], "score": (vectors[at] * queries[which]).sum(axis=1)})
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
    return found.drop_duplicates(["query", "vec_id"]).groupby("query").head(k)


class Forest:
    """Numbers of vectors under every prefix of up to ``TOP_BITS`` bits, by tree.

    Every query gets at least ``least`` different candidates, where there are so many.
    """

    def __init__(self, rows: DataFrame, largest: float, least: int):
        self.largest, self.least = largest, least

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tops = strings(matrix(batch.column("vector").to_pylist()), largest, False) >> (STRING_BITS - TOP_BITS)
                found, n = np.unique(tops + (np.arange(TREES)[:, None] << TOP_BITS), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["prefix", "n"])

        counts = rows.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")).toPandas()
        finest = np.zeros(TREES << TOP_BITS, np.int64)
        finest[counts["prefix"]] = counts["n"]
        self.levels = [finest.reshape(TREES, 1 << bits, -1).sum(axis=2) for bits in range(TOP_BITS + 1)]
        self.rows = int(self.levels[0][0, 0])

    def candidates(self, found: np.ndarray) -> np.ndarray:
        """Matches of each query by prefix length, tree and query."""
        trees = np.arange(TREES)[:, None]
        return np.stack([self.levels[bits][trees, found >> (STRING_BITS - bits)] for bits in range(TOP_BITS + 1)])

    def level(self, found: np.ndarray, enough: int) -> np.ndarray:
        """The longest prefix at which each query has enough candidates.

        Trees may find the same rows, so one of them must hold the least number alone.
        """
        n = self.candidates(found)
        return np.maximum(((n.sum(axis=1) >= enough) & (n.max(axis=1) >= self.least)).sum(axis=0) - 1, 0)

    def enough(self, queries: np.ndarray, nearest: pd.DataFrame, recall: float) -> int:
        """The fewest candidates (a power of two) that reach ``recall`` for queries with known neighbours."""
        own, theirs = strings(queries, self.largest, True), strings(matrix(nearest["vector"]), self.largest, False)
        differ = (own[:, nearest["query"]] ^ theirs).min(axis=0)  # the tree with the longest common prefix
        shared = STRING_BITS - np.ceil(np.log2(differ + 1)).astype(int)
        enough = 1
        while enough < self.rows * TREES and (shared >= self.level(own, enough)[nearest["query"]]).mean() < recall:
            enough *= 2
        return enough


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int, recall: float = RECALL) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each of ``queries``, which are rows of it.

    Both have ``vec_id`` and ``embedding``; other columns are ignored. A row
    is not its own neighbour. Rows that ``usable_vectors`` leaves out take no
    part. Of equal vectors only the ``k + 1`` smallest ids can be among the
    nearest, so only they are searched, and equal queries are searched once.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer
    than ``k`` rows where there are fewer candidates. Vectors need one length.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = stage(usable_vectors(table).withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
                 .drop("copy").dropDuplicates(["vector", "vec_id"]), "forest-rows")
    asked = stage(usable_vectors(queries), "forest-queries")
    distinct = stage(asked.groupBy("vector").agg(F.min("vec_id").alias("query_id")), "forest-distinct-queries")
    sample = distinct.orderBy(F.xxhash64("query_id")).limit(SAMPLED_QUERIES).toPandas()
    if not len(sample):
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score"))

    def norm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([(matrix(batch.column("vector").to_pylist()) ** 2).sum(axis=1).max()])], ["norm"])

    forest = Forest(rows, rows.mapInArrow(norm, "norm double").agg(F.max("norm")).first()[0], k + 1)
    tried = matrix(sample["vector"])
    enough = forest.enough(tried, exact_neighbours(rows, tried, k + 1), recall)
    root = min(TOP_BITS, max(0, int(np.ceil(np.log2(max(forest.rows, 1) / SEGMENT_ROWS)))))

    # Close vectors share their prefix: a segment that holds many is dealt out to parts, and its walks visit them all.
    parts = (forest.levels[root] // SEGMENT_ROWS + 1).ravel()
    first_part = np.cumsum(parts) - parts

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = strings(matrix(batch.column("vector").to_pylist()), forest.largest, False)
            dealt = mix(batch.column("vec_id").to_numpy().astype(np.uint64)) >> np.uint64(1)
            for tree in range(TREES):
                segment = (found[tree] >> (STRING_BITS - root)) + (tree << root)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first_part[segment] + dealt.astype(np.int64) % parts[segment]), pa.array(found[tree]),
                     *batch.columns], ["segment", "string", "vec_id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = strings(matrix(batch.column("vector").to_pylist()), forest.largest, True)
            levels = forest.level(found, enough)
            matches = forest.candidates(found).sum(axis=1)[levels, np.arange(batch.num_rows)]
            whole = matches >= forest.rows
            levels[whole] = 0
            for tree in range(TREES):
                first = (found[tree] >> (STRING_BITS - levels)) << (STRING_BITS - levels)
                wide = 1 << np.maximum(root - levels, 0)  # segments under a prefix shorter than the segments' own
                wide[whole & (tree > 0)] = 0
                which = np.repeat(np.arange(batch.num_rows), wide)
                step = np.arange(len(which)) - np.repeat(np.cumsum(wide) - wide, wide)
                segment = (first[which] >> (STRING_BITS - root)) + step + (tree << root)
                n = parts[segment]
                part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first_part[segment], n)
                which = np.repeat(which, n)
                take = pa.array(which)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(first[which]), pa.array((1 << (STRING_BITS - levels))[which]),
                     batch.column("query_id").take(take), batch.column("vector").take(take)],
                    ["segment", "first", "width", "query_id", "vector"])

    def search(asked_here: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("string")
        if not len(held) or not len(asked_here):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, order = matrix(held["vector"]), held["vec_id"].to_numpy(), held["string"].to_numpy()
        low = np.searchsorted(order, asked_here["first"])
        high = np.searchsorted(order, asked_here["first"] + asked_here["width"])
        repeats = int(held["vec_id"].value_counts().max())
        queries, asking, found = matrix(asked_here["vector"]), asked_here["query_id"].to_numpy(), []
        for (a, b), group in pd.DataFrame({"low": low, "high": high}).groupby(["low", "high"]).indices.items():
            if b > a:
                for some in np.array_split(group, -(-len(group) * int(b - a) // PRODUCTS)):
                    near = nearest_rows(queries[some], vectors[a:b], ids[a:b], k + 1, repeats)
                    found.append(near.assign(query_id=asking[some][near["query"]])[["query_id", "vec_id", "score"]])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    trees = rows.mapInArrow(plant, "segment long, string long, vec_id long, vector binary")
    walks = distinct.select("query_id", "vector").mapInArrow(
        ask, "segment long, first long, width long, query_id long, vector binary")
    found = walks.groupBy("segment").cogroup(trees.groupBy("segment")).applyInPandas(
        search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"))
    answers = best(found, k + 1, "query_id").select(F.col("query_id").alias("same"), "vec_id", "score")
    own = asked.join(distinct.withColumnRenamed("query_id", "same"), "vector").select(
        F.col("vec_id").alias("query_id"), "same")
    return best(own.join(answers, "same").where("vec_id != query_id"), k, "query_id").select(
        "query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The nearest vectors of every vector whose id is divisible by 20, among all others."""
    table = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0"), k)
