import pytest

from telestrata.sources.jdbc import read_jdbc_table


def test_partitioned_read_needs_bounds(spark):
    # made-up connection settings; the call fails before any connection is attempted
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:none://nowhere/db", "subscriber", {"user": "u", "password": "p"},
                        partition_column="sid", num_partitions=4)
