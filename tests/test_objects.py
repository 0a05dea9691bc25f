"""Manifests, upload pairs, write rules and the object round trip."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

from pyspark.sql import functions as F

from runledger.functions.manifests import DEFAULT_HEADER, PIP_BLOCK, manifest_text

PKG = "sys array<string>, pins array<struct<name:string,version:string>>, loose array<string>, head string"


def _manifests(spark, rows):
    df = spark.createDataFrame(rows, PKG)
    return [r[0] for r in df.select(manifest_text(F.col("head"), F.col("sys"), F.col("pins"), F.col("loose"))).collect()]


def test_manifest_texts_and_hashes(spark):
    texts = _manifests(spark, [
        (None, None, None, None),
        (None, None, None, "echo hi\n"),
        (["unixODBC-devel", "gcc-c++"], [("numpy", "1.15.4")], ["pandas"], None),
        ([], [], [], None)])
    assert hashlib.sha1(texts[0].encode()).hexdigest() == "164ddca79cdf3e1b070bf4667a51bf5b64dc0cb3"
    assert hashlib.sha1(texts[1].encode()).hexdigest() == "3275c121fe9a237cd8c4b2245e21c84404726f56"
    assert texts[2] == (DEFAULT_HEADER + "\nsudo yum -y install unixODBC-devel gcc-c++\n" + PIP_BLOCK
                        + "\nnumpy==1.15.4 \\\npandas \\")
    assert hashlib.sha1(texts[2].encode()).hexdigest() == "0cc83f87502e432da264702779cee4ed9e248beb"
    assert texts[3] == texts[0]  # empty lists count as absent


UPLOADS = ("upload_id bigint, run_id bigint, task_id string, bucket string, keys array<string>, "
           "local_files array<string>, file_type string, replace boolean, requested_at timestamp")
