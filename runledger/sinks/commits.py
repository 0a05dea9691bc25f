"""Commits of several files or tables in one step: numbered JSON files, each renamed into place."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as the session's file systems know it, and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and content of the latest commit in ``folder``; 0 and nothing before the first."""
    p, fs = hadoop_path(spark, folder)
    names = sorted(x.getPath().getName() for x in fs.listStatus(p)) if fs.exists(p) else []
    names = [x for x in names if x.endswith(".json")]
    if not names:
        return 0, {}
    stream = fs.open(hadoop_path(spark, f"{folder}/{names[-1]}")[0])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return int(names[-1].split(".")[0]), json.loads(text)


def commit(spark: SparkSession, folder: str, number: int, content: dict) -> None:
    """Make ``content`` commit ``number``; an error if another writer was faster."""
    draft, fs = hadoop_path(spark, f"{folder}/{uuid.uuid4().hex}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if not fs.rename(draft, hadoop_path(spark, f"{folder}/{number:012d}.json")[0]):
        raise OSError(f"another writer made commit {number} of {folder}")
