"""Similarity join of texts by the Jaccard index of their five-word shingles.

Chosen-path search: in each of several independent runs, texts are split by
the value of a sampled shingle; groups that are still large are split again by
further samples, and small groups are compared text by text. Similar texts
share most shingles, so they rarely part. The number of runs follows from the
recall that is asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.components import connected
from runledger.llm.storage import join_to_groups, read_documents, stage
from runledger.llm.text_arrays import mix, pieces, shingles, utf8

SIMILARITY = 0.8
RECALL = 0.999
# Samples of the shingle set that paths choose from.
SAMPLES = 64
# Groups up to this size are compared directly, unless their texts have more bytes than one comparison may hold.
SMALL = 500
SMALL_BYTES = 8 << 20
# How often a group is split before what is still large is compared in tiles.
SPLITS = 2
# Rows, and bytes of text, of many groups that are compared in one call (expected numbers).
TASK_ROWS = 1000
TASK_BYTES = 4 << 20

_SEEDS = mix(np.arange(1001, 1001 + SAMPLES, dtype=np.uint64)) | np.uint64(1)


def runs_needed(similarity: float, recall: float) -> int:
    """Runs until a pair just at the threshold has met with probability ``recall``, were all its groups large.

    A group is split by one sample, or by two in a share of cases that keeps
    the expected number of places where such a pair stays together at one.
    """
    twice = 1 / similarity - 1
    parted = (1 - twice) * (1 - similarity) + twice * (1 - similarity) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - parted) ** SPLITS))


def sampled_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the shingle set (null for a text without words), samples of the set, and the text's ``bytes``."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, first = shingles(*utf8(batch.column("text")))
            full = np.flatnonzero(np.diff(first))
            digests: list = [None] * batch.num_rows
            samples: list = [None] * batch.num_rows
            if len(full):
                lowest = np.stack([np.minimum.reduceat(found * seed, first[full]) for seed in _SEEDS], axis=1)
                for i, row in zip(full.tolist(), lowest.view(np.int64)):
                    own = np.unique(found[first[i]:first[i + 1]])
                    digests[i] = np.array([len(own), own.sum(), mix(own).sum()], np.uint64).tobytes()
                    samples[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(samples, pa.list_(pa.int64())),
                 pc.binary_length(batch.column("text")).cast(pa.int64())], ["doc_id", "digest", "samples", "bytes"])

    return docs.select("doc_id", "text").mapInArrow(sample, "doc_id long, digest binary, samples array<long>, bytes long")


def paths(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Small groups of sets that may hold similar ones, without single sets.

    ``doc_id``, ``bytes``, ``path``, and the group's ``members`` and ``group_bytes``.
    """
    def split(rows: DataFrame, start: Column | None = None) -> DataFrame:
        """Follow each path to the one or two samples from ``start`` on, by default one that the path's hash chooses."""
        draws = F.when(F.pmod(F.xxhash64("path", F.lit(-1)), F.lit(10_000)) < (1 / similarity - 1) * 10_000,
                       F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        first = F.xxhash64("path") if start is None else start
        chosen = F.pmod(first + F.col("draw") * 31, F.lit(SAMPLES)).cast("int")
        return rows.select("doc_id", "bytes", "samples", "path", F.explode(draws).alias("draw")).select(
            "doc_id", "bytes", F.xxhash64("path", "draw", F.get("samples", chosen)).alias("path"))

    starts = F.array(*[F.lit(r) for r in range(runs_needed(similarity, recall))])
    # Each run starts from a sample of its own: two runs with the same first split would not be independent.
    rows, found = split(sets.withColumn("path", F.explode(starts)), F.col("path")), None
    for level in range(SPLITS):
        rows = stage(rows, "join-paths")
        sizes = rows.groupBy("path").agg(
            F.count("*").alias("members"), F.sum("bytes").alias("group_bytes")).where("members > 1")
        sized = join_to_groups(rows, stage(sizes, "join-path-sizes"), "path", "members")
        last = level == SPLITS - 1
        small = sized if last else sized.where(F.col("members") <= SMALL)
        found = small if found is None else found.unionByName(small)
        if not last:
            large = sized.where(F.col("members") > SMALL).select("doc_id", "path")
            rows = split(large.join(sets, "doc_id"))
    return found


def compare_groups(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Compare the texts within each of several groups; every text's shingles are made once."""
    texts = rows.drop_duplicates("doc_id")
    sets = {}
    for part in pieces([pa.RecordBatch.from_pandas(texts[["doc_id", "text"]], preserve_index=False)]):
        found, first = shingles(*utf8(part.column("text")))
        sets |= {i: np.unique(found[a:b]) for i, a, b in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:])}
    own_paths = dict(zip(texts["doc_id"], texts["paths"]))
    ids, copies, tiles = (rows[c].to_numpy() for c in ("doc_id", "copies", "tile"))
    results = [np.zeros((3, 0))]
    for (path, low, high), members in rows.groupby(["path", "low", "high"]).indices.items():
        members = members[np.argsort(ids[members])]
        near = similar_pairs([sets[i] for i in ids[members]], similarity)
        if near.any():
            new = near & ~met_before([own_paths[i] for i in ids[members]], path)
            if low != high:  # pairs within a tile belong to that tile's meeting with itself
                new &= tiles[members][:, None] != tiles[members]
            label = np.arange(len(members))
            while (lower := np.minimum(label, np.where(near, label, len(label)).min(axis=1))).sum() < label.sum():
                label = lower
            linked = near.any(axis=1)
            results.append(np.stack((ids[members], ids[members][label], new @ copies[members]))[:, linked])
    doc, other, links = np.concatenate(results, axis=1).astype(np.int64)
    return pd.DataFrame({"doc_id": doc, "other": other, "links": links})


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have a Jaccard index of at least ``similarity``, as a matrix."""
    sizes = np.array([len(x) for x in sets])
    common = shared(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(near, False)
    return near


def met_before(paths_of: list[np.ndarray], here: int) -> np.ndarray:
    """Which rows also share a group whose path comes before this one, where their pairs are counted."""
    earlier = [np.array([p for p in own if p < here], np.int64) for own in paths_of]
    owner = np.repeat(np.arange(len(earlier)), [len(x) for x in earlier])
    return shared(np.concatenate(earlier), owner, len(earlier)) > 0


def shared(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of values that each two of ``n`` owners have in common; each owner's values are distinct."""
    total = np.zeros((n, n), np.float32)
    if not len(values):
        return total
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    same = values[1:] == values[:-1]
    often = np.append(same, False) | np.append(False, same)
    owner, column = owner[often], np.cumsum(np.append(True, ~same)[often]) - 1
    width = (4 << 20) // n + 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        present = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        total += present @ present.T
    return total


def similar_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard index of at least ``similarity``.

    ``docs`` has a unique ``doc_id`` and ``text``; words are lower-cased runs
    between white space. Returns one row per document: ``doc_id``,
    ``class_id`` (smallest id among all documents it is linked to, directly or
    through others) and ``links`` (number of other documents that are similar
    enough, copies included). A text without words is in a class by itself.
    """
    sets = stage(sampled_sets(docs), "join-sets")
    groups = sets.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    groups = stage(groups, "join-groups")
    firsts = stage(sets.join(groups.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id"), "join-firsts")
    found = stage(paths(firsts.select("doc_id", "samples", "bytes"), similarity, recall), "join-small-groups")
    own = found.groupBy("doc_id").agg(F.collect_set("path").alias("paths"))
    # A group that no split made small is compared tile by tile, each row meeting every tile once.
    tiles = F.greatest(F.ceil(F.col("members") / SMALL), F.ceil(F.col("group_bytes") / SMALL_BYTES)).cast("int")
    tiles = F.least(tiles, F.col("members").cast("int"))
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    meetings = (found.withColumn("tiles", tiles).withColumn("tile", tile)
                .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                .withColumn("low", F.least("tile", "other_tile")).withColumn("high", F.greatest("tile", "other_tile")))
    members = own.join(firsts.select("doc_id", "copies"), "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    meetings = stage(meetings.select("doc_id", "bytes", "path", "tile", "low", "high"), "join-meetings")
    count, size = meetings.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    batches = max(count // TASK_ROWS, size // TASK_BYTES) + 1
    compared = (meetings.select("doc_id", "path", "tile", "low", "high").join(members, "doc_id")
                .groupBy(F.pmod(F.xxhash64("path", "low", "high"), F.lit(batches))).applyInPandas(
                    lambda rows: compare_groups(rows, similarity), "doc_id long, other long, links long"))
    links = stage(compared, "join-links")
    classes = connected(links.where("doc_id != other").select("doc_id", "other"))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    decided = (groups.withColumnRenamed("first_id", "doc_id").join(counts, "doc_id", "left")
               .join(classes, "doc_id", "left")
               .select("digest", "copies", F.coalesce("class_id", "doc_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    worded = join_to_groups(sets.where("digest IS NOT NULL").select("doc_id", "digest"),
                            stage(decided, "join-classes"), "digest", "copies")
    empty = sets.where("digest IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("links"))
    return worded.select("doc_id", "class_id", "links").unionByName(empty)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document at a similarity of 0.8."""
    return similar_classes(read_documents(spark, root))
