import pytest

from keyward.plans import reports as jobs
from tests.compare import assert_same_rows

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(jobs) if n.endswith("_SQL") and n != "AS_OF_SQL")


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, base), base, getattr(jobs, name.upper() + "_SQL"))
