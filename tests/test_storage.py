import pytest
from pyspark.sql import functions as F

from telestrata.plans import storage as st
from telestrata.session import fresh_folder
from telestrata.sources import files
from telestrata.tables import SPECS, SOURCE_TABLES, TableSet
from tests.oracle import assert_matches_sql, normalise

CASES = [
    (st.source_to_bronze, st.SOURCE_TO_BRONZE_SQL),
    (st.csv_round_trip, st.CSV_ROUND_TRIP_SQL),
    (st.parquet_create_once, st.PARQUET_CREATE_ONCE_SQL),
    (st.parquet_append_batch, st.PARQUET_APPEND_BATCH_SQL),
    (st.staged_overwrite, st.STAGED_OVERWRITE_SQL),
    (st.register_tables, st.REGISTER_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_storage_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_bronze_round_trip_is_exact_and_rerun_replaces_one_load(spark, odd):
    t = TableSet(spark, odd)
    bronze = fresh_folder(spark, "test-bronze")
    st.source_to_bronze(spark, odd, "L1", bronze).collect()
    st.source_to_bronze(spark, odd, "L2", bronze).collect()
    st.source_to_bronze(spark, odd, "L1", bronze).collect()
    for name in SOURCE_TABLES:
        for load in ("L1", "L2"):
            back = files.read_text_table(spark, f"{bronze}/{name}/load_id={load}", SPECS[name].schema)
            assert normalise(back.collect()) == normalise(t.get(name).collect()), (name, load)
        assert len(files.snapshots(spark, f"{bronze}/{name}/load_id=L1")) == 2
        assert len(files.snapshots(spark, f"{bronze}/{name}/load_id=L2")) == 1


def test_text_edge_cases_survive(spark):
    from datetime import datetime
    # made-up values exercising delimiter, quote, newline, backslash and spacing edge cases
    rows = [(1, 'a,b "q"\nline', None, " lead", "trail ", datetime(2025, 1, 2, 3, 4, 5, 123456)),
            (2, "", "back\\slash", "   ", "ünïcödé", None)]
    schema = "id long, a string, b string, c string, d string, ts timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = fresh_folder(spark, "test-csv")
    files.write_delimited(df, path)
    back = files.read_delimited(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_failed_replace_keeps_old_table(spark, sf001):
    path = fresh_folder(spark, "test-table")
    base = TableSet(spark, sf001).subscriber
    files.create_table(base, path)
    boom = base.withColumn("sid", F.when(F.col("sid") > 0, F.raise_error("writer stopped")).otherwise(F.col("sid")))
    with pytest.raises(Exception):
        files.replace_table(boom, path)
    assert files.read_stored(spark, path).count() == base.count()
    with pytest.raises(files.TableExistsError):
        files.create_table(base, path)


def test_registered_name_follows_replacement(spark, sf001):
    lake = fresh_folder(spark, "test-lake")
    st.register_tables(spark, sf001, "silver_t", lake).collect()
    path = f"{lake}/silver_t/subscriber"
    files.replace_table(files.read_stored(spark, path).limit(5), path)
    st.register_table(spark, "silver_t", "subscriber", path)
    assert spark.sql("SELECT count(*) FROM silver_t.subscriber").first()[0] == 5


def test_text_that_looks_like_a_null_mark_survives(spark):
    from telestrata.session import fresh_folder
    from telestrata.sources import files
    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",), ("\\N\n",)]
    df = spark.createDataFrame(rows, "v string")
    path = fresh_folder(spark, "test-text")
    files.write_delimited(df, path)
    assert sorted(map(repr, files.read_delimited(spark, path, df.schema).collect())) == sorted(map(repr, df.collect()))


def test_snapshots_are_ordered_by_number(spark):
    from telestrata.session import fresh_folder
    from telestrata.sources import files
    path = fresh_folder(spark, "test-many")
    for number in (999_998, 999_999):
        files._publish(spark, path, f"snapshot-{number:06d}-x")
    for value in (1, 2):
        files.replace_table(spark.createDataFrame([(value,)], "v int"), path)
    assert files.read_stored(spark, path).first()[0] == 2
    assert [int(p.split("-")[-2]) for p in files.superseded_snapshots(spark, path, 1)] == [999_998, 999_999, 1_000_000]


def test_appends_are_seen_whole_and_rewrite_nothing(spark):
    path = fresh_folder(spark, "test-append")
    first = files.create_table(spark.range(5), path, state={"batches": [1], "owner": "a"})
    before = spark.read.parquet(first).inputFiles()
    with pytest.raises(Exception):
        files.append_table(spark.range(5).select(F.raise_error(F.lit("writer stopped")).cast("long").alias("id")), path, state={"batches": [1, 2]})
    assert files.read_stored(spark, path).count() == 5 and files.table_state(spark, path) == {"batches": [1], "owner": "a"}
    files.append_table(spark.range(5, 8), path, state={"batches": [1, 2]})
    assert sorted(r.id for r in files.read_stored(spark, path).collect()) == list(range(8))
    assert files.table_state(spark, path) == {"batches": [1, 2], "owner": "a"}
    assert set(before) < set(files.read_stored(spark, path).inputFiles())
    assert files.superseded_snapshots(spark, path, 1) == []  # the append still uses the first folder
    files.replace_table(spark.range(1), path)
    assert len(files.superseded_snapshots(spark, path, 1)) == 2


def test_appended_columns_may_be_new_wider_or_in_another_order(spark):
    path = fresh_folder(spark, "test-columns")
    files.create_table(spark.createDataFrame([(1, "a", 1.5)], "id int, name string, price float"), path)
    files.append_table(spark.createDataFrame([("b", 2 ** 40, True)], "Name string, id bigint, extra boolean"), path)
    files.append_table(spark.createDataFrame([(3, 0.1)], "id smallint, price double"), path)
    table = files.read_stored(spark, path)
    assert table.schema.simpleString() == "struct<id:bigint,name:string,price:double,extra:boolean>"
    assert sorted(map(tuple, table.collect())) == [(1, "a", 1.5, None), (3, None, 0.1, None), (2 ** 40, "b", None, True)]
    for value, kind in (("x", "string"), (1.5, "double")):  # neither type holds all values of the other
        with pytest.raises(files.SchemaChangeError, match="id"):
            files.append_table(spark.createDataFrame([(value,)], f"id {kind}"), path)
    assert files.read_stored(spark, path).count() == 3


def test_a_small_merge_leaves_other_buckets_in_place(spark):
    from telestrata.sources import buckets
    path = fresh_folder(spark, "test-buckets")
    rows = spark.range(1000).select("id", F.lit("old").alias("v")).union(spark.createDataFrame([(None, "no key")], "id long, v string"))
    buckets.create_bucketed_table(rows, path, "id", 8)
    before = set(files.read_stored(spark, path).inputFiles())
    newest = lambda old, new: old.join(new.select("id"), "id", "left_anti").unionByName(new)
    changes = spark.createDataFrame([(7, "new"), (5000, "new")], "id long, v string")
    touched = buckets.merge_into_buckets(changes, path, newest)
    assert 1 <= len(touched) <= 2
    table = files.read_stored(spark, path)
    assert table.columns == ["id", "v"] and table.count() == 1002
    assert sorted(r.id for r in table.where("v = 'new'").collect()) == [7, 5000]
    assert len(before & set(table.inputFiles())) == len(before) - len(touched)
    assert buckets.merge_into_buckets(changes.limit(0), path, newest) == []
    with pytest.raises(RuntimeError, match="stopped"):
        buckets.merge_into_buckets(changes, path, lambda old, new: (_ for _ in ()).throw(RuntimeError("stopped")))
    assert files.read_stored(spark, path).count() == 1002
    everything = spark.range(20).select("id", F.lit("x").alias("v"))
    buckets.merge_into_buckets(everything, path, lambda old, new: old.limit(0))  # buckets may become empty
    assert files.read_stored(spark, path).count() < 1002
