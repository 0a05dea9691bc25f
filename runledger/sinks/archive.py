"""Live tables and their archive, changed together."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.sinks.commits import commit, latest_commit

DAY = "archived_ds"


class ArchivedTables:
    """Tables whose rows move from a live part to an archive partitioned by day.

    A move writes every table once, each row either to the live part or to a
    day of the archive, into a folder of its own. One commit then names the new
    live parts and adds the archived days, for all tables at once. A move that
    stops before leaves everything as it was; what it had written is not named
    by any commit. Live parts of earlier commits stay on disk for readers that
    still use them.
    """

    def __init__(self, spark: SparkSession, location: str, tables: dict[str, DataFrame]):
        self.spark, self.location, self.first = spark, location.rstrip("/"), tables

    def _read(self, table: str, folders: list[str], archived: bool) -> DataFrame:
        schema = T.StructType([*self.first[table].schema.fields, T.StructField(DAY, T.DateType())])
        rows = self.spark.createDataFrame([], schema)
        for f in folders:
            part = self.spark.read.schema(schema).parquet(f"{self.location}/{f}/{table}")
            rows = rows.unionByName(part.where(F.col(DAY).isNotNull() if archived else F.col(DAY).isNull()))
        return rows

    def live(self, table: str) -> DataFrame:
        number, state = latest_commit(self.spark, f"{self.location}/commits")
        return self._read(table, [state["live"]], False).drop(DAY) if number else self.first[table]

    def archive(self, table: str) -> DataFrame:
        return self._read(table, latest_commit(self.spark, f"{self.location}/commits")[1].get("archive", []), True)

    def move(self, choose: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]) -> DataFrame:
        """Archive the rows for which ``choose`` adds a non-null ``archived_ds``; returns their number by table and day."""
        number, state = latest_commit(self.spark, f"{self.location}/commits")
        folder = uuid.uuid4().hex
        for table, rows in choose({t: self.live(t) for t in self.first}).items():
            # Rebalancing gives files of even size, however many rows stay or share a day.
            rows.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{self.location}/{folder}/{table}")
        commit(self.spark, f"{self.location}/commits", number + 1,
               {"live": folder, "archive": [*state.get("archive", []), folder]})
        counts = [self._read(t, [folder], True).groupBy(F.col(DAY).alias("ds")).agg(F.count(F.lit(1)).alias("n_rows"))
                  .select(F.lit(t).alias("table_name"), "ds", "n_rows") for t in self.first]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out
