"""Reading the corpus, staging intermediate tables and joining rows to uneven groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.session import fresh_location

# Rows of one Arrow batch sent to Python: long texts must not add up to a batch that fills a worker.
BATCH_ROWS = 2000
HEAVY_GROUPS = 1000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def write_stage(df: DataFrame, path: str, *folders: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back; what was shuffled for it leaves the disks at once.

    Rows are kept in one folder for each value of the columns ``folders``.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*folders).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and safe from lost executors."""
    return write_stage(df, fresh_location(df.sparkSession, job))


class Rounds:
    """Staged tables of a job that works in rounds, each of which can be dropped once the next one is written."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.base, self.made = spark, fresh_location(spark, job), 0

    def stage(self, df: DataFrame, *folders: str) -> tuple[DataFrame, str]:
        """``df`` as a staged table, and the name to drop it by."""
        self.made += 1
        name = f"table-{self.made:05d}"
        return write_stage(df, f"{self.base}/{name}", *folders), name

    def drop(self, *names: str) -> None:
        """Delete tables that this object has written, or folders of them."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of many ``rows`` to one row per ``key`` that says how many of them it has.

    Groups holding more than a thousandth of all rows, of which there are
    fewer than a thousand, are broadcast; so no task receives a large group.
    Both inputs are read several times and should be staged tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) * HEAVY_GROUPS > total
    large = F.broadcast(groups.where(heavy))
    spread = rows.join(large, key)
    rest = rows.join(F.broadcast(groups.where(heavy).select(key)), key, "left_anti")
    return spread.unionByName(rest.join(groups.where(~heavy), key))
