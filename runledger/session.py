"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date/time arithmetic, adaptive
# execution for partition coalescing and skew-join splitting at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Starting points for a large cluster (hundreds of executors, tens of terabytes per job): many
# initial shuffle partitions that adaptive execution coalesces to ~256 MB each, 256 MB scan splits,
# skewed join partitions split above 1 GB, broadcasts only below the measured 64 MB, and streaming
# state kept in RocksDB rather than on the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "runledger", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured for the jobs (local runs, tests, the CLI)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # Listing many files (log trees, file streams) runs a parallel listing job; its default of
    # 10,000 tasks suits a large cluster, not a few local cores.
    conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(max(8, 8 * shuffle_partitions))
    if not master.startswith("local"):
        conf.update(CLUSTER_SETTINGS)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All jobs compute days and intervals in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sink tables and lineage cuts.

    On a cluster this is ``spark.checkpoint.dir`` as the deployment sets it, a
    location every executor can reach. A local session may leave it unset and
    gets a fresh local folder; on a cluster that is an error.
    """
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(conf_dir or tempfile.mkdtemp(prefix="runledger-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, empty location under the shared folder for one run of ``job``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/runledger/{job}/{uuid.uuid4().hex}"


def local_path(location: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local location."""
    if location.startswith("file:"):
        rest = location[5:]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    return location


class LineageCutter:
    """Materialises intermediate results of an iterative job as Parquet tables in the shared folder.

    Reading a written table back cuts the lineage (a lost executor recomputes
    from the last round, not from the first) and, unlike ``checkpoint()`` on
    an uncached result, computes each round only once.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = fresh_location(spark, job)
        self.round = 0

    def cut(self, df):
        self.round += 1
        path = f"{self.base}/round-{self.round:05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
