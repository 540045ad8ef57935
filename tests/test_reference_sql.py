"""Each query that has reference SQL matches DuckDB running it over the same tables."""
import pytest

from canopy import jobs
from canopy.operators.catalog import LookupFailed
from tests.compare import duck, duck_rows, spark_rows, sql_files

SQL = sql_files()
# Queries that resolve each requested year to its period and must fail when one is missing.
PERIOD_LOOKUP = {"work_plan", "work_plan_cross"}


def test_work_plan_fails_on_missing_period(spark, data_root):
    # In the odd tables pantanal asks for 2023 and 2024, which its dataset has no periods for.
    with pytest.raises(LookupFailed):
        jobs.work_plan(spark, f"{data_root}/odd").collect()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    if scale == "odd" and name in PERIOD_LOOKUP:
        pytest.skip("the odd tables request years without periods; see test below")
    root = f"{data_root}/{scale}"
    con = duck(root)
    expected, columns = duck_rows(con, SQL[name])
    got = spark_rows(getattr(jobs, name)(spark, root), columns)
    assert len(got) == len(expected)
    assert got == expected
