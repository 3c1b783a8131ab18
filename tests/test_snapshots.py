import tempfile

from pyspark.sql import functions as F

from keyward.operators.baseline import reconcile_baseline
from keyward.plans import changes
from keyward.sources.snapshots import is_complete, load_written_snapshot, write_table
from keyward.sources.tables import load_snapshot


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_copies_every_row_and_marks_completion(spark, sf001):
    out = tempfile.mkdtemp(prefix="keyward-export-") + "/snap"
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in changes.snapshot_export(spark, sf001, out).collect()}
    assert len(counts) == 7 and all(a == b for a, b in counts.values())
    copy = load_written_snapshot(spark, out)
    original = load_snapshot(spark, sf001)
    for name, df in original.tables().items():
        assert _rows(copy.tables()[name]) == _rows(df)


def test_folder_without_manifest_is_refused(spark, sf001):
    out = tempfile.mkdtemp(prefix="keyward-partial-") + "/snap"
    write_table(load_snapshot(spark, sf001).users, out, "users")
    assert not is_complete(spark, out)
    try:
        load_written_snapshot(spark, out)
    except FileNotFoundError:
        return
    raise AssertionError("an incomplete folder was loaded")


def test_baseline_reconcile_is_idempotent(spark, sf001):
    grants, once = reconcile_baseline(load_snapshot(spark, sf001))
    out = tempfile.mkdtemp(prefix="keyward-baseline-") + "/snap"
    written = {name: write_table(df, out, name) for name, df in once.tables().items()}
    from keyward.sources.tables import Snapshot
    _, twice = reconcile_baseline(Snapshot(**written))
    for name in ("permissions", "roles", "role_permissions", "users", "user_roles"):
        assert _rows(twice.tables()[name]) == _rows(written[name]), name
    listed = {(r.role_name, r.resource, r.action) for r in grants.collect()}
    assert len(listed) == 15
    assert {a for r, _, a in listed if r == "user"} == {"read"}


def test_registration_job_quarantines_without_passwords(spark, sf001):
    out = tempfile.mkdtemp(prefix="keyward-reg-") + "/snap"
    outcomes = changes.registration_batch(spark, sf001, out)
    quarantine = spark.read.parquet(f"{out}/quarantine.parquet")
    assert "password" not in quarantine.columns
    assert quarantine.count() == outcomes.filter(F.col("status") == 422).count()
