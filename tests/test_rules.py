"""Hand-made cases, one per business rule, over a tiny lake written by the test.

All names, numbers and addresses below are made up for the test.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from telestrata.plans import complaints, gold, quality, refresh
from telestrata.tables import DELTA_ADDRESS_SCHEMA, DELTA_SUBSCRIBER_SCHEMA, SPECS

D1, D2, D3 = datetime(2021, 1, 1), datetime(2022, 1, 1), datetime(2023, 1, 1)


def _sub(sid, flag="A", pre="null", post="null", add="AD_1", upd=D1, email=None, name="n"):
    return (sid, name, 5000000000 + sid, email, add, D1, upd, flag, pre, post)


TABLES = {
    "country": [("CN_1", "Aland"), ("CN_2", "Aland"), ("CN_3", "Borduria")],
    "city": [("CT_1", "One", "CN_1"), ("CT_2", "Two", "CN_2"), ("CT_3", "Three", "CN_9"), ("CT_4", "Four", "CN_3")],
    "address": [("AD_1", "1 Road", "CT_1"), ("AD_2", "2 Road", "CT_2"), ("AD_3", "3 Road", "CT_3"),
                ("AD_4", "4 Road", None), ("AD_5", "5 Road", "CT_4")],
    "plan_prepaid": [("PR_1", "pre one", Decimal(100)), ("PR_0", "pre free", Decimal(0))],
    "plan_postpaid": [("PO_1", "post one", Decimal(900)), ("PO_N", "post unpriced", None)],
    "staff": [(10001, "agent", 6000000001, None, D1, D1, "A", "AD_1", "PR_1", "PO_1")],
    "subscriber": [
        _sub(1, pre="PR_1", post="PO_1"),           # both plans: charged the prepaid price
        _sub(2, pre="PR_0", post="PO_1"),           # prepaid priced 0: charged 0
        _sub(3, pre="null", post=None),             # no plan: counted, 0
        _sub(4, pre="PR_99"),                       # unknown plan: counted, 0
        _sub(5, flag="a", pre="PR_1"), _sub(6, flag=None, pre="PR_1"), _sub(7, flag="A ", pre="PR_1"),
        _sub(8, add=None, pre="PR_1"),              # no address: NULL country
        _sub(9, add="AD_3", pre="PR_1"),            # city points to no country
        _sub(10, add="AD_4", pre="PR_1"),           # address without city
        _sub(11, add="AD_2", post="PO_1"),          # second country id with the same name
        _sub(12, add="AD_5", upd=None),
    ],
    "complaint": [(1, 1, "Billing", "x", "Open", 10001, D1, None), (2, None, "Billing", "x", "Open", 10001, D1, None),
                  (3, 999, "Billing", "x", "Open", 10001, D1, None), (4, 2, "Billing", "x", "Closed", None, D1, D2)],
    "delta_subscriber": [
        _sub(1, upd=D3, email="new@x", pre="PR_1", post="PO_1") + (1,),
        _sub(1, upd=D2, email="old@x", pre="PR_1", post="PO_1") + (2,),   # older version arrives later
        _sub(2, upd=D3, email=None, pre="PR_0", post="PO_1") + (1,),       # newest has NULL e-mail
        _sub(12, upd=datetime(1969, 12, 31, 23, 59, 59)) + (1,),           # 1969 loses to the NULL default
        _sub(11, upd=D3, add="AD_2", post="PO_1") + (2,),                  # address changed in batch 1
        _sub(9, upd=D3, add="AD_3", pre="PR_1") + (1,),                    # address not in the batch
    ],
    "delta_address": [("AD_2", "2 New Road", "CT_4", 1)],
}


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("mini"))
    schemas = {n: SPECS[n].schema for n in SPECS}
    schemas.update({"delta_subscriber": DELTA_SUBSCRIBER_SCHEMA, "delta_address": DELTA_ADDRESS_SCHEMA})
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_widening_keeps_every_subscriber(spark, mini):
    g = {r["subscriberid"]: r for r in gold.subscriber_details(spark, mini).collect()}
    assert len(g) == 12
    assert (g[1]["pre_amount"], g[1]["pos_amount"]) == (100, 900)
    assert g[4]["prepaid_desc"] is None and g[3]["postpaid_desc"] is None
    assert g[8]["country"] is None and g[9]["city"] == "Three" and g[9]["country"] is None
    assert g[10]["address"] == "4 Road" and g[10]["city"] is None


def test_revenue_rules(spark, mini):
    report = {r["Country"]: (r["total_subscriber"], int(r["total_revenue"]))
              for r in gold.revenue_report(spark, mini).collect()}
    # Aland: 1 (100), 2 (0), 3 (0), 4 (0), 11 (900) across two country ids with one name; 12 (0)
    assert report == {"Aland": (5, 1000), None: (3, 300), "Borduria": (1, 0)}


def test_complaints_of_unknown_subscribers_are_dropped(spark, mini):
    ids = {r["complaintId"] for r in gold.complaint_details(spark, mini).collect()}
    assert ids == {1, 4}
    work = {r["staff_id"]: r["complaints"] for r in complaints.staff_workload(spark, mini).collect()}
    assert work == {10001: 3, None: 1}


def test_refresh_rules(spark, mini):
    g = {r["subscriberid"]: r for r in refresh.compacted_gold(spark, mini).collect()}
    assert g[1]["emailid"] == "new@x"                      # the newer version survives
    assert g[2]["emailid"] is None                         # whole row, NULL fields included
    assert g[12]["update_date"] == datetime(1970, 1, 1)    # NULL default outranks 1969
    assert g[11]["address"] == "2 New Road" and g[11]["country"] == "Borduria"
    assert g[9]["city"] == "Three"                         # geography from silver when not in the batch
    assert g[3]["update_date"] == D1 and len(g) == 12


def test_address_change_reaches_only_later_subscriber_versions(spark, mini):
    first = {r["subscriberid"]: r for r in refresh.appended_rows(spark, mini, 1).collect()}
    assert 11 not in first
    second = {r["subscriberid"]: r for r in refresh.appended_rows(spark, mini, 2).collect()}
    assert second[11]["address"] == "2 New Road"


def test_constraint_checks_count_repeats(spark, mini):
    rows = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
            for r in quality.check_constraints(spark, mini).collect()}
    assert rows[("country", "duplicate_key", "cn_id")] == 0
    assert rows[("subscriber", "too_long", "active_flag")] == 1   # 'A ' is two characters


def test_empty_inputs_give_empty_outputs(spark, tmp_path):
    root = str(tmp_path / "empty")
    schemas = {n: SPECS[n].schema for n in SPECS}
    schemas.update({"delta_subscriber": DELTA_SUBSCRIBER_SCHEMA, "delta_address": DELTA_ADDRESS_SCHEMA})
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    assert gold.revenue_report(spark, root).count() == 0
    df = refresh.compacted_gold(spark, root)
    assert df.count() == 0 and df.columns == gold.GOLD_COLUMNS
