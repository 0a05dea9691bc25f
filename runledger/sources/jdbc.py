"""Reading a relational table in parallel slices over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, **options) -> DataFrame:
    """Read ``table`` at ``url``; credentials and driver come in ``options`` (e.g. ``user``, ``password``).

    With ``partition_column`` (numeric, date or timestamp) the read is split
    into ``num_partitions`` range slices between the column's least and
    greatest value, taken with one bounded query first. Spark's bounds only
    split the read -- the first and last slices are open-ended -- so no row
    is lost or read twice whatever the bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column:
        bounds_sql = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        b = (spark.read.format("jdbc").option("url", url).option("dbtable", bounds_sql)
             .options(**options).load().first())
        if b is not None and b[0] is not None:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(b[0]))
                      .option("upperBound", str(b[1])).option("numPartitions", str(num_partitions)))
    return reader.load()
