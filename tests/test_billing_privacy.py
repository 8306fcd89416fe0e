"""Plan prices and charges, complaint backlog and churn, change batches, erasure and exports."""

import hashlib
import hmac
from datetime import date

import pytest
from telestrata.plans import billing, storage
from telestrata.sources.files import current_snapshot, read_stored
from tests.oracle import duck_rows


def test_billing_a_month_again_replaces_it(spark, sf001, tmp_path):
    path = str(tmp_path / "charges")
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    both = billing.monthly_charges(spark, sf001, (may, june), path).count()
    kept = current_snapshot(spark, f"{path}/2026-05")
    again = billing.monthly_charges(spark, sf001, (june,), path)
    assert current_snapshot(spark, f"{path}/2026-05") == kept
    assert again.count() + spark.read.parquet(kept).count() == both


def test_superseded_snapshots_leave_the_newest(spark, sf001, tmp_path):
    listed = storage.superseded_snapshots(spark, sf001, path=str(tmp_path / "address")).collect()
    batches = [r[0] for r in duck_rows(sf001, "SELECT DISTINCT batch_id FROM delta_address ORDER BY 1")[1]]
    assert [(r["snapshot_no"], r["last_batch"]) for r in listed] == list(enumerate([None, *batches], 1))[:-3]
    for r in listed:
        rows = duck_rows(sf001, f"SELECT count(DISTINCT add_id) FROM (SELECT add_id FROM address UNION ALL SELECT add_id FROM delta_address "
                                f"WHERE batch_id <= {r['last_batch'] or 0})")[1][0][0]
        assert r["row_count"] == rows == spark.read.parquet(r["path"]).count()
