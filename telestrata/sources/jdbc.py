"""Parallel reads of relational source tables over JDBC.

A whole-table read through one connection makes one task read everything. Given a numeric or date
column with known bounds, Spark splits the read into ``num_partitions`` range queries that run in
parallel; rows whose range column is NULL are read by the first range. Connection properties
(user, password) are passed straight to the reader and never logged or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | str | None = None,
                    upper_bound: int | str | None = None, num_partitions: int = 1,
                    fetch_size: int = 10_000, extra_options: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` unchanged; split into range reads on ``partition_column`` when given.

    Zone-less timestamps are read as ``timestamp_ntz`` so their wall-clock value is kept.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true"))
    for key, value in {**properties, **(extra_options or {})}.items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned JDBC read needs lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()
