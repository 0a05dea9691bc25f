"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per distinct text, compared with the index by a sort-merge anti-join
that leaves the index where it lies, and what is new is appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.storage import join_to_groups, read_documents, stage
from runledger.session import fresh_location

INDEX_COLUMNS = "digest BINARY, keep_id BIGINT"


def text_digest(text) -> F.Column:
    """SHA-256 of a text whose letters A-Z are lower-cased; a null text counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the row that was kept.

    ``location`` is a folder that every executor can reach. An index that
    exists there is continued; its bucket count must be the one it was made
    with. The bucket count decides how many tasks compare a batch with the
    index, so it should grow with the corpus that is expected.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int):
        self.spark, self.location, self.buckets = spark, location, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} ({INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch, append its new texts, and return the decision on every row.

        ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of
        equal new texts the largest id stays; a text already in the index
        stays out and points to the row kept back then. ``group_size`` counts
        the batch's rows with that text. Rows repeated with the same id all
        carry the same decision. An empty batch gives no rows.
        """
        digests = stage(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
        groups = stage(groups, "digest-groups")
        fresh = groups.hint("merge").join(self.rows(), "digest", "left_anti")
        (fresh.select("digest", F.col("newest").alias("keep_id")).repartition(self.buckets, "digest")
         .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.location).mode("append").saveAsTable(self.table))
        decided = groups.select("digest", "newest", "group_size").hint("merge").join(self.rows(), "digest")
        added = fresh_ids(decided)
        return join_to_groups(digests, stage(added, "digest-decisions"), "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", (F.col("added") & (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))


def fresh_ids(decided: DataFrame) -> DataFrame:
    """Mark the digests whose kept row belongs to the batch itself."""
    return decided.select("digest", "keep_id", "group_size", (F.col("keep_id") == F.col("newest")).alias("added"))


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Say for every document which row with the same text stays, starting from an empty index."""
    index = DigestIndex(spark, fresh_location(spark, "digest-index"), bucket_count(spark))
    return index.add(read_documents(spark, root))


EXACT_COPIES_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
         AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""
