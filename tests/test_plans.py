"""Plan shapes the jobs rely on at scale."""

from pyspark.sql import functions as F

from keyward.operators import access, decisions
from keyward.sources.tables import load_snapshot, read_table
from tests import bruteforce


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_effective_permissions_shuffles_once_and_broadcasts_catalogs(spark, sf001):
    plan = _plan(access.effective_permissions(load_snapshot(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_replay_audits_each_request_once(spark, sf001):
    snap = load_snapshot(spark, sf001)
    plan = _plan(decisions.authorize_requests(snap, read_table(spark, sf001, "access_requests")))
    assert plan.count("RoundRobinPartitioning") <= 1
    assert plan.count("WindowGroupLimit") == 2
    assert "EvalPython" not in plan


def test_hot_accounts_and_tokens_are_split(spark, sf001):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
              # A partition is split between the tasks that wrote it; merged into one, so little data has only one such task.
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        snap, requests = load_snapshot(spark, sf001), read_table(spark, sf001, "access_requests")
        # One validly signed request is repeated under ids made up for the test, so that its token and account are hot.
        signed = next(r["request_id"] for r in bruteforce.rows(sf001, "access_requests")
                      if (r["authorization"] or "").startswith("Bearer ")
                      and bruteforce.audit(r["authorization"].split(" ")[1], r["ts"])[0] == "ok")
        copies = requests.filter(F.col("request_id") == signed).limit(1).withColumn(
            "request_id", F.explode(F.sequence(F.lit(10 ** 9), F.lit(10 ** 9 + 5000))))
        requests = requests.unionByName(copies)
        for job, joins in ((decisions.authorize_requests, 2), (decisions.check_permissions, 1), (decisions.resolve_token_sessions, 1)):
            decided = job(snap, requests)
            decided.collect()
            final = decided._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert final.count("SortMergeJoin(skew=true)") >= joins, (job.__name__, [line for line in final.splitlines() if "Join" in line])
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
