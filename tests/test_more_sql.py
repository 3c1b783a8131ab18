import pytest

from keyward.plans import decisions, reports, validation
from tests.compare import assert_same_rows

CASES = [
    (reports.constraint_audit, reports.CONSTRAINT_AUDIT_SQL),
    (reports.revoked_token_usage, reports.REVOKED_TOKEN_USAGE_SQL),
    (reports.emails_taken, reports.EMAILS_TAKEN_SQL),
    (decisions.classify_logins, decisions.CLASSIFY_LOGINS_SQL),
    (decisions.daily_login_outcomes, decisions.DAILY_LOGIN_OUTCOMES_SQL),
    (decisions.resolve_token_sessions, decisions.RESOLVE_TOKEN_SESSIONS_SQL),
    (validation.validate_role_updates, validation.VALIDATE_ROLE_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_session_batches_match_duckdb_sql(spark, request, folder):
    from keyward.plans import changes

    base = request.getfixturevalue(folder)
    assert_same_rows(changes.login_batch(spark, base), base, changes.LOGIN_BATCH_SQL)
    assert_same_rows(changes.logout_batch(spark, base), base, changes.LOGOUT_BATCH_SQL)
