"""Property tests: compaction ignores row order and is idempotent; text landing loses nothing."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from telestrata.plans.gold import GOLD_COLUMNS
from telestrata.plans.refresh import compact
from telestrata.session import fresh_folder
from telestrata.sources.files import read_delimited, write_delimited

GOLD_SCHEMA = ("subscriberid long, subscribername string, contactnumber long, emailid string, address string, "
               "city string, country string, create_date timestamp_ntz, update_date timestamp_ntz, "
               "active_flag string, prepaid_desc string, pre_amount decimal(10,0), postpaid_desc string, "
               "pos_amount decimal(10,0)")

texts = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12))
times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: datetime(2025, 1, 1) + timedelta(days=d)))
version = st.tuples(st.integers(1, 4), texts, times, st.sampled_from(["A", "I", None, "a"]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(vs):
    return [(sid, name, None, None, None, None, None, None, t, flag, None, None, None, None)
            for sid, name, t, flag in vs]


@SETTINGS
@given(st.lists(version, min_size=1, max_size=25), st.randoms())
def test_compaction_is_order_free_and_idempotent(spark, vs, rnd):
    rows = _rows(vs)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = compact(spark.createDataFrame(rows, GOLD_SCHEMA))
    b = compact(spark.createDataFrame(shuffled, GOLD_SCHEMA).repartition(3))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got_a, got_b = sorted(a.collect(), key=key), sorted(b.collect(), key=key)
    assert got_a == got_b
    assert sorted(compact(a).collect(), key=key) == got_a
    assert len(got_a) == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=15))
def test_delimited_text_round_trip(spark, pairs):
    # made-up text values, including quotes, commas, newlines and padding
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    rows = [(i, a, b) for i, a, b in rows if a != "\\N" and b != "\\N"]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = fresh_folder(spark, "prop-csv")
    write_delimited(df, path)
    assert sorted(read_delimited(spark, path, df.schema).collect(), key=lambda r: r[0]) == sorted(rows)
