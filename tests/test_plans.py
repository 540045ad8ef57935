"""Physical-plan checks: equi-joins for spatial work, one overlay call, pushdown and pruning."""
import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.operators import facts as FX
from canopy.plans import features as FB
from canopy.plans.store import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def flagship(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="wh-"))
    r = FB.resolve(wh, wh.inputs.job_config)
    FB.ensure_pieces(wh, r.plan, wh.inputs.job_config)
    cands = FB.candidate_facts(wh, r, dt.datetime(2030, 1, 1))
    periods = [x.id_period for x in r.plan.select("id_period").distinct().collect()]
    fresh = FX.new_facts(cands, wh.features().where(F.col("id_period").isin(periods)))
    return cands, fresh


def test_spatial_join_is_an_equi_join(flagship):
    cands, _ = flagship
    plan = _plan(cands)
    assert "CartesianProduct" not in plan
    # the only nested-loop joins allowed are on the tiny catalog (dataset name pattern match)
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "ilike" in plan.lower()
    assert "BroadcastHashJoin" in plan


def test_overlay_runs_once_per_pair(flagship):
    cands, _ = flagship
    plan = cands._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"cnp_overlay\(", plan)) == 1


def test_fact_scan_is_pruned_and_filtered(flagship):
    _, fresh = flagship
    plan = _plan(fresh)
    scans = [line for line in plan.splitlines() if "features.parquet" in line]
    assert scans
    scan = scans[0]
    assert "PushedFilters: [In(id_period" in scan or "In(id_period" in scan
    assert "geom" not in scan.split("ReadSchema:")[1]


def test_candidates_shuffle_once_before_append(flagship):
    _, fresh = flagship
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    # the dedupe and the anti-join share one exchange on the candidate side; one on existing keys
    assert len(re.findall(r"Exchange hashpartitioning\(_k0", plan)) == 2
