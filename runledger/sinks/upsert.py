"""Upserts into Parquet tables by rewriting only the hash buckets a batch touches.

Without a transactional table format, an upsert rewrites files. Rows live in
buckets of ``pmod(xxhash64(key), n)``. A batch writes new copies of the
buckets it touches to a folder of its own; then one small file, renamed into
place, names the folder that holds each bucket from now on. A run that stops
before the rename leaves the table as it was. A merge must be idempotent:
merging the same batch twice gives the same table.

Copies that a later batch of the same run replaces are deleted. A run that
stopped halfway leaves its unnamed folder behind, and a new run leaves the
buckets it replaces from earlier runs; no version refers to them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
VERSIONS = "_versions"
# Folders and version files written by this process: the only ones it removes.
_written: set[str] = set()


def bucket_of(key_cols, n_buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(n_buckets)).cast("int")


def _hadoop(spark, path: str):
    """``path`` as the session's file systems know it, and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark, path: str) -> list[str]:
    p, fs = _hadoop(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []


def current_version(spark, path: str) -> dict:
    """The table's ``number`` of commits, its count of ``buckets`` and the ``folders`` that hold them."""
    files = [x for x in _names(spark, f"{path}/{VERSIONS}") if x.endswith(".json")]
    if not files:
        return {"number": 0, "buckets": None, "folders": {}}
    p, fs = _hadoop(spark, f"{path}/{VERSIONS}/{files[-1]}")
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _write_buckets(rows: DataFrame, path: str, key_cols, n_buckets: int) -> str:
    folder = uuid.uuid4().hex
    _written.add(f"{path}/{folder}")
    rows.withColumn(BUCKET, bucket_of(key_cols, n_buckets)).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    return folder


def _switch(spark, path: str, version: dict, folder: str, n_buckets: int) -> None:
    """Make the buckets in ``folder`` the current ones, then remove what they replace."""
    new = [x.split("=")[1] for x in _names(spark, f"{path}/{folder}") if x.startswith(f"{BUCKET}=")]
    number = version["number"] + 1
    text = json.dumps({"number": number, "buckets": n_buckets, "folders": version["folders"] | dict.fromkeys(new, folder)})
    name = f"{path}/{VERSIONS}/{number:012d}.json"
    draft, fs = _hadoop(spark, f"{path}/{VERSIONS}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, _hadoop(spark, name)[0]):
        raise OSError(f"another writer committed {name}")
    _written.add(name)
    old = f"{path}/{VERSIONS}/{version['number']:012d}.json"
    replaced = [f"{path}/{version['folders'][b]}/{BUCKET}={b}" for b in new
                if b in version["folders"] and f"{path}/{version['folders'][b]}" in _written]
    for gone in replaced + [old] * (old in _written):
        fs.delete(_hadoop(spark, gone)[0], True)


def merge_into(batch: DataFrame, path: str, key_cols, merge, n_buckets: int = 64) -> DataFrame:
    """Merge ``batch`` into the bucketed table at ``path``; returns the rewritten buckets' rows.

    ``merge(rows)`` takes current rows of the touched buckets together with
    the batch (same columns) and returns the new rows for those buckets; it
    must group by (a superset of) ``key_cols`` so buckets stay closed.
    ``n_buckets`` counts for a new table only; a table keeps its own number.
    """
    spark = batch.sparkSession
    version = current_version(spark, path)
    n_buckets = version["buckets"] or n_buckets
    rows = batch.persist()  # read twice below
    try:
        found = rows.select(bucket_of(key_cols, n_buckets).alias(BUCKET)).distinct().collect()  # at most n_buckets
        touched = [str(r[0]) for r in found]
        if not touched:
            return batch.limit(0)
        held = [f"{path}/{version['folders'][b]}/{BUCKET}={b}" for b in touched if b in version["folders"]]
        merged = merge(spark.read.schema(batch.schema).parquet(*held).unionByName(rows) if held else rows)
        folder = _write_buckets(merged, path, key_cols, n_buckets)
    finally:
        rows.unpersist()
    _switch(spark, path, version, folder, n_buckets)
    return spark.read.schema(merged.schema).parquet(f"{path}/{folder}").drop(BUCKET)


def read_merged(spark, path: str, schema) -> DataFrame:
    """The whole merged table without its bucket column."""
    folders = current_version(spark, path)["folders"]
    if not folders:
        return spark.createDataFrame([], schema).drop(BUCKET)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}/{BUCKET}={b}" for b, f in folders.items()]).drop(BUCKET)


def replace_buckets(rows: DataFrame, path: str, key_cols, n_buckets: int = 64) -> None:
    """Replace whole buckets of the table at ``path`` with ``rows``.

    For rows recomputed from complete buckets of a store bucketed the same
    way: every key of a touched bucket is present, so no merge is needed.
    """
    version = current_version(rows.sparkSession, path)
    n_buckets = version["buckets"] or n_buckets
    _switch(rows.sparkSession, path, version, _write_buckets(rows, path, key_cols, n_buckets), n_buckets)
