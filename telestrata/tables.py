"""Declared schemas of the source tables and a reader for a folder of Parquet tables.

Each source table is a flat relation whose first column is its primary key. Text columns carry the
source database's length limits, which Parquet does not enforce; the quality checks test them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    # character limits of text columns, from the source DDL
    limits: dict[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, TS, I = T.StringType(), T.LongType(), T.TimestampNTZType(), T.IntegerType()
MONEY = T.DecimalType(10, 0)

SUBSCRIBER_SCHEMA = _schema(
    ("sid", L), ("name", S), ("mob", L), ("email", S), ("add_id", S), ("sys_cre_date", TS),
    ("sys_upd_date", TS), ("active_flag", S), ("prepaid_plan_id", S), ("postpaid_plan_id", S))
ADDRESS_SCHEMA = _schema(("add_id", S), ("street", S), ("ct_id", S))

# Source column length limits, in characters.
SPECS: dict[str, TableSpec] = {
    "country": TableSpec("country", _schema(("cn_id", S), ("cn_name", S)),
                         {"cn_id": 10, "cn_name": 45}),
    "city": TableSpec("city", _schema(("ct_id", S), ("ct_name", S), ("cn_id", S)),
                      {"ct_id": 10, "ct_name": 45, "cn_id": 10}),
    "address": TableSpec("address", ADDRESS_SCHEMA, {"add_id": 10, "street": 45, "ct_id": 10}),
    "plan_prepaid": TableSpec("plan_prepaid", _schema(("plan_id", S), ("plan_desc", S), ("amount", MONEY)),
                              {"plan_id": 10, "plan_desc": 45}),
    "plan_postpaid": TableSpec("plan_postpaid", _schema(("plan_id", S), ("plan_desc", S), ("amount", MONEY)),
                               {"plan_id": 10, "plan_desc": 45}),
    "staff": TableSpec("staff", _schema(
        ("staff_id", L), ("name", S), ("mob", L), ("email", S), ("sys_cre_date", TS), ("sys_upd_date", TS),
        ("active_flag", S), ("add_id", S), ("prepaid_plan_id", S), ("postpaid_plan_id", S)),
        {"name": 45, "email": 45, "active_flag": 1, "add_id": 10, "prepaid_plan_id": 20,
         "postpaid_plan_id": 20}),
    "complaint": TableSpec("complaint", _schema(
        ("cmp_id", L), ("sid", L), ("regarding", S), ("descr", S), ("status", S), ("staff_id", L),
        ("sys_cre_date", TS), ("sys_upd_date", TS)),
        {"regarding": 45, "descr": 45, "status": 45}),
    "subscriber": TableSpec("subscriber", SUBSCRIBER_SCHEMA,
                            {"name": 45, "email": 45, "add_id": 10, "active_flag": 1,
                             "prepaid_plan_id": 20, "postpaid_plan_id": 20}),
}

SOURCE_TABLES = ["country", "city", "address", "plan_prepaid", "plan_postpaid", "staff", "complaint",
                 "subscriber"]
LOOKUP_TABLES = ["country", "city", "plan_prepaid", "plan_postpaid", "address"]

SUBSCRIBER_COLUMNS = [f.name for f in SUBSCRIBER_SCHEMA.fields]

DELTA_SUBSCRIBER_SCHEMA = T.StructType(SUBSCRIBER_SCHEMA.fields + [T.StructField("batch_id", I, True)])
DELTA_ADDRESS_SCHEMA = T.StructType(ADDRESS_SCHEMA.fields + [T.StructField("batch_id", I, True)])
BRONZE_SUBSCRIBER_SCHEMA = T.StructType([T.StructField(c, S, True) for c in SUBSCRIBER_COLUMNS]
                                        + [T.StructField("load_id", S, True)])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableSet:
    """Lazy accessor for a folder of Parquet tables: ``TableSet(spark, root).subscriber``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        """The table's DataFrame; one file listing per table and accessor."""
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
