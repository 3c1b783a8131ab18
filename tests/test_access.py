import pytest

from keyward.functions.storage import stored
from keyward.operators.access import access_profiles
from keyward.plans import access as jobs
from keyward.sources.tables import Snapshot
from tests.compare import assert_same_rows

CASES = [
    (jobs.effective_permissions, jobs.EFFECTIVE_PERMISSIONS_SQL),
    (jobs.permission_provenance, jobs.PERMISSION_PROVENANCE_SQL),
    (jobs.admin_accounts, jobs.ADMIN_ACCOUNTS_SQL),
    (jobs.users_with_permission, jobs.USERS_WITH_PERMISSION_SQL),
    (jobs.redundant_direct_grants, jobs.REDUNDANT_DIRECT_GRANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, base), base, sql) > 0


def test_narrowed_profiles_equal_the_full_ones_without_broadcast_joins(spark):
    """Both grant tables are narrowed by shuffle joins here, and their union is joined again."""
    users = stored(spark.range(1, 2001).selectExpr("id", "id % 5 > 0 AS is_active"), "users")
    snap = Snapshot(
        users=users, roles=spark.createDataFrame([(1, "admin"), (2, "user")], "id bigint, name string"),
        permissions=spark.createDataFrame([(1, "documents", "read"), (2, "documents", "create")],
                                          "id bigint, resource string, action string"),
        role_permissions=spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "role_id bigint, permission_id bigint"),
        user_roles=stored(users.selectExpr("id AS user_id", "IF(id % 9 = 0, 1L, 2L) AS role_id"), "user-roles"),
        user_permissions=stored(users.selectExpr("id AS user_id", "2L AS permission_id").where("user_id % 4 = 0"), "grants"),
        sessions=None)
    only = stored(spark.range(0, 3000, 3).selectExpr("id AS user_id"), "only")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found, full = (access_profiles(snap, ids).selectExpr("user_id", "is_active", "is_admin", "sort_array(granted) AS granted")
                       .collect() for ids in (only, None))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(found) == sorted(row for row in full if row.user_id % 3 == 0)
    assert len(found) == 666
