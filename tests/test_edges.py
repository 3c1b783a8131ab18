"""Inputs at the edge of the rules: trailing newlines, tables left empty, ids named before they exist."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from keyward.functions.text import email_ok
from keyward.plans import changes, validation
from keyward.sources.tables import read_table


def test_an_email_with_a_newline_is_refused(spark):
    made_up = spark.createDataFrame([("a@b.com",), ("a@b.com\n",), ("a@b\n.com",)], "email STRING")
    assert [r[0] for r in made_up.select(email_ok(F.col("email"))).collect()] == [True, False, False]


def test_retention_may_keep_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="keyward-retention-") + "/kept"
    changes.session_retention(spark, sf001, as_of=dt.datetime(2100, 1, 1), out_dir=out).collect()
    assert read_table(spark, out, "sessions").count() == 0


@pytest.mark.parametrize("job", [validation.validate_registrations, validation.validate_profile_updates,
                                 validation.validate_permissions, validation.validate_roles,
                                 validation.validate_role_updates], ids=lambda job: job.__name__)
def test_rejected_commands_are_quarantined(spark, sf001, job):
    out = tempfile.mkdtemp(prefix="keyward-quarantine-") + "/run"
    checked = job(spark, sf001, out)
    quarantine = spark.read.parquet(f"{out}/quarantine.parquet")
    log = "account_commands" if job in (validation.validate_registrations, validation.validate_profile_updates) else "admin_commands"
    sent = read_table(spark, sf001, log).drop("password", "password_confirm")
    assert quarantine.columns == ["seq", "error_fields", *[c for c in sent.columns if c != "seq"]]
    assert quarantine.select(*sent.columns).exceptAll(sent).count() == 0
    assert {r.seq for r in quarantine.collect()} == {r.seq for r in checked.filter(~F.col("valid")).collect()}


def test_new_roles_and_permissions_take_no_named_id(spark, sf001):
    commands = read_table(spark, sf001, "admin_commands")
    for job, column in ((changes.role_definition_batch, "role_id"), (changes.permission_catalog_batch, "permission_id")):
        created = {r[column] for r in job(spark, sf001).filter("reason = 'created'").collect()}
        assert created and not created & {r[0] for r in commands.select(column).collect()}
