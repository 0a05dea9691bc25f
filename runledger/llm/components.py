"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.storage import stage


def connected(links: DataFrame) -> DataFrame:
    """Smallest id of the component of every linked id: ``doc_id``, ``class_id``.

    ``links`` has two columns of ids. Rounds alternate two rewirings: every id
    passes its larger neighbours on to the smallest id it knows, then does the
    same with its smaller ones. They end when nothing changes, with each id
    linked to the smallest of its component alone.
    """
    a, b = links.columns
    pairs, before = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), None
    while True:
        pairs = stage(pairs.where("high > low").distinct(), "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("high").alias("doc_id"), F.col("low").alias("class_id"))
        before = state
        both = pairs.select(F.col("high").alias("id"), F.col("low").alias("near")).union(pairs.select("low", "high"))
        least = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("root"))
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("root").alias("low"))
        large = stage(large.distinct(), "components-large")
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(root, "high")
        pairs = small.select(F.col("low").alias("high"), F.col("root").alias("low")).union(small.select("high", "root"))
