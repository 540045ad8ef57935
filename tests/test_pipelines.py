"""Ingest, feature building and control records: reruns, failures and bookkeeping."""
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy import jobs
from canopy.operators import catalog as C
from canopy.plans import features as FB
from canopy.plans import ingest as I
from canopy.plans.store import Warehouse
from canopy.sources import tables as TB

RUN = dt.datetime(2026, 1, 2, 3, 4, 5)


@pytest.fixture()
def wh(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="wh-"))


def test_build_features_appends_once(spark, wh):
    first = FB.build_features(wh, wh.inputs.job_config, RUN)
    rows = first.collect()
    assert rows, "the configured biome-years have pieces that meet zones"
    keys = {(r.id_period, r.id_data_loi_loinames, r.id_data_class, r.gid_polygon) for r in rows}
    assert len(keys) == len(rows)
    assert {r.created_at for r in rows} == {RUN}
    # every period and class id comes from the checked lookups
    plan_periods = {r.id_period for r in jobs.work_plan(spark, wh.root).collect()}
    assert {r.id_period for r in rows} <= plan_periods
    second = FB.build_features(wh, wh.inputs.job_config, RUN + dt.timedelta(hours=1))
    assert second.count() == 0


def test_build_features_area_matches_overlay_geometry(spark, wh):
    from canopy.functions import geometry as G
    out = FB.build_features(wh, wh.inputs.job_config, RUN)
    bad = out.where(F.abs(G.area(F.col("geom")) - F.col("area")) > 1e-12).count()
    assert bad == 0
    kinds = {r.k for r in out.select(G.describe("geom").getField("kind").alias("k")).collect()}
    assert kinds <= {"MultiPolygon"}


def test_ingest_rerun_is_stable(spark, wh):
    a = {r.biome: r for r in I.ingest(wh, wh.inputs.job_config).collect()}
    staged_a = sorted((r.biome, r.year, r.gid) for r in wh.staged().collect())
    pieces_a = sorted(r.fid for r in wh.pieces().collect())
    b = {r.biome: r for r in I.ingest(wh, wh.inputs.job_config).collect()}
    assert sorted((r.biome, r.year, r.gid) for r in wh.staged().collect()) == staged_a
    assert sorted(r.fid for r in wh.pieces().collect()) == pieces_a
    assert not any(r.added for r in b.values())
    assert {k: v.period_id for k, v in a.items()} == {k: v.period_id for k, v in b.items()}
    # caatinga asks for 2025 while its dataset ends in 2024: a period is added once
    assert a["caatinga"].added and a["caatinga"].year == 2025
    added = wh.period().where(F.col("end_date") == F.lit(dt.date(2025, 7, 31))).collect()
    assert len(added) == 1 and added[0].start_date == dt.date(2024, 7, 31)


def test_gids_are_dense_per_biome_year(spark, wh):
    I.ingest(wh, wh.inputs.job_config)
    per = wh.staged().groupBy("biome", "year").agg(
        F.count("*").alias("n"), F.min("gid").alias("lo"), F.max("gid").alias("hi"),
        F.count_distinct("gid").alias("d")).collect()
    assert per
    for r in per:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_gids_do_not_depend_on_range_size(spark, data_root):
    t = TB.Tables(spark, f"{data_root}/sf0.01")
    from canopy.operators import source as S
    jobs_df = C.resolved_biomes(t.job_config).select("biome", "year")
    rows = S.extract_jobs(t.yearly_deforestation, jobs_df)
    one = sorted((r.biome, r.year, r.gid, r.uid) for r in S.assign_gid(rows).collect())
    many = sorted((r.biome, r.year, r.gid, r.uid) for r in S.assign_gid(rows, 7).collect())
    assert one == many


def test_staging_check_is_clean(spark, data_root):
    out = jobs.staging_check(spark, f"{data_root}/sf0.001", 16)
    rows = out.collect()
    assert rows and all(r.ok for r in rows if r.staged_area is not None and r.staged_area > 0)
    assert all(r.over_cap == 0 for r in rows)


def test_next_period_rules(spark, data_root):
    t = TB.Tables(spark, f"{data_root}/sf0.01")
    period = t.period
    top = period.agg(F.max("id")).first()[0]
    jobs_df = spark.createDataFrame(
        [("cerrado", 2024, 7), ("caatinga", 2025, 5), ("amazon", 2026, 3)],
        "biome string, year int, id_data long")
    got = {r.biome: r for r in C.next_period(jobs_df, period).collect()}
    assert got["cerrado"].action == "exists"
    assert got["amazon"].action == "added" and got["amazon"].id == top + 1
    assert got["caatinga"].action == "added" and got["caatinga"].id == top + 2
    assert got["amazon"].start_date == dt.date(2024, 7, 31)   # gap years spanned
    back = spark.createDataFrame([("cerrado", 1990, 7)], "biome string, year int, id_data long")
    with pytest.raises(C.LookupFailed):
        C.next_period(back, period)


def test_requested_biomes_statuses(spark, data_root):
    t = TB.Tables(spark, f"{data_root}/sf0.01")
    got = {r.biome: r.status for r in C.requested_biomes(t.job_config).collect()}
    assert got["cerrado"] == "ok" and got["Pampa"] == "unknown"
    assert got["pantanal"] == "unconfigured" and got["mata_atlantica"] == "ok"


def test_lookup_fails_without_clearing_class(spark, data_root):
    t = TB.Tables(spark, f"{data_root}/sf0.01")
    lookup = spark.createDataFrame([("x", 2)], "biome string, id_data long")  # no class link
    with pytest.raises(C.LookupFailed):
        C.class_id_lookup(lookup, t.dataset_class, t.land_class)


def test_declared_schema_rejects_other_types(spark, tmp_path):
    # a made-up period table whose id is stored as text
    spark.createDataFrame([("1", 2)], "id string, id_data long").write.parquet(
        str(tmp_path / "period.parquet"))
    with pytest.raises(TB.SchemaMismatch):
        TB.read_table(spark, str(tmp_path), "period")


def test_quarantine_and_staged_cover_the_extract(spark, wh):
    from canopy.operators import source as S
    I.ingest(wh, wh.inputs.job_config)
    jobs_df = C.resolved_biomes(wh.inputs.job_config).select("biome", "year")
    extract = S.extract_jobs(wh.source(), jobs_df).count()
    quarantined = spark.read.parquet(wh.path("quarantine")).count()
    assert wh.staged().count() + quarantined == extract
    verdicts = {r.verdict for r in spark.read.parquet(wh.path("quarantine")).collect()}
    assert verdicts <= {"bad_srid", "bad_type", "unparseable"}


def test_period_files_hold_iso_dates(spark, wh):
    import glob
    import json
    out = jobs.export_periods(spark, wh.root, wh.dir)
    assert out.count() > 0
    files = glob.glob(f"{wh.path('publish/periods')}/id_data_=*/*.json")
    record = json.loads(open(files[0]).readline())
    first = record["periods"][0]
    assert len(first["end_date"]) == 10 and first["end_date"][4] == "-"


def test_next_period_job_appends_once(spark, wh):
    first = {r.biome: r.action for r in jobs.next_period(spark, wh.root, wh.dir).collect()}
    assert first["caatinga"] == "added"
    second = {r.biome: r.action for r in jobs.next_period(spark, wh.root, wh.dir).collect()}
    assert second["caatinga"] == "exists"


def test_contract_quarantine_keeps_all_columns(spark, wh):
    verdicts = jobs.geometry_contract(spark, wh.root, wh.dir)
    bad = spark.read.parquet(wh.path("quarantine_contract"))
    assert bad.count() == verdicts.where("verdict <> 'ok'").count()
    assert set(TB.SCHEMAS["yearly_deforestation"].names) <= set(bad.columns)
    assert verdicts.count() == wh.source().count()


def test_spatial_layout_window_scan(spark, wh):
    laid = jobs.spatial_layout(spark, wh.root, 1.0, wh.dir)
    plain = wh.pieces()
    assert laid.count() == plain.count()
    window = ((F.col("xmin") <= -50.0) & (F.col("xmax") >= -56.0)
              & (F.col("ymin") <= -10.0) & (F.col("ymax") >= -16.0))
    a = sorted(r.fid for r in laid.where(window).select("fid").collect())
    b = sorted(r.fid for r in plain.where(window).select("fid").collect())
    assert a == b
    cells = laid.select("cell", F.floor(F.col("xmin")).cast("string").alias("i"),
                        F.floor(F.col("ymin")).cast("string").alias("j")).collect()
    assert all(r.cell == f"{r.i}_{r.j}" for r in cells)


def test_quarantine_report_matches_staging_quarantine(spark, wh):
    I.ingest(wh, wh.inputs.job_config)
    staged_bad = spark.read.parquet(wh.path("quarantine"))
    expected = sorted((r.biome, r.year, r.verdict, r["count"]) for r in
                      staged_bad.groupBy("biome", "year", "verdict").count().collect())
    got = sorted((r.biome, r.year, r.verdict, r.rows)
                 for r in jobs.quarantine_report(spark, wh.root).collect())
    assert got == expected


def test_work_item_counts_matched_and_cross(spark, data_root):
    root = f"{data_root}/sf0.01"
    matched = jobs.work_plan(spark, root).where("biome = 'cerrado'").count()
    cross = jobs.work_plan_cross(spark, root).where("biome = 'cerrado'")
    assert matched == 12                      # 3 years x 4 layers
    assert cross.count() == 36                # 3 years x 3 periods x 4 layers
    assert cross.where("year = period_year").count() == matched


def test_overlay_drop_empty(spark, data_root):
    root = f"{data_root}/sf0.001"
    keep = jobs.overlay(spark, root, 1)
    drop = jobs.overlay(spark, root, 1, drop_empty=True)
    assert drop.where("area <= 0").count() == 0
    assert drop.count() == keep.where("area > 0").count()
