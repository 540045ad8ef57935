"""All periods loaded from the biomes' own tables, revised deliveries, and repairs of the fact table."""
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy import jobs, session
from canopy.operators import analytics as A
from canopy.operators import catalog as C
from canopy.operators import facts as FX
from canopy.operators import source as S
from canopy.operators import spatial as SP
from canopy.plans.store import Warehouse

RUN = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 2, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
BIOMES = ("amazon", "cerrado", "pampa")


def _warehouse(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="wh-"))


def _settings(spark, wh, polygons):
    """One table for each biome."""
    rows = []
    for biome in BIOMES:
        path = f"{wh.dir}/own/{biome}-table"
        polygons.where(F.col("biome") == biome).write.parquet(path)
        rows.append((biome, path))
    return spark.createDataFrame(rows, "biome string, source_table string")


def _expected(wh, polygons):
    """Area per period and zone link straight from the polygons, and the polygons in each period and layer."""
    t = wh.inputs
    sound = S.current_clearing(polygons.where(F.col("biome").isin(list(BIOMES))).join(
        S.geometry_contract(polygons).where("verdict = 'ok'").select("uid", "updated_at"), ["uid", "updated_at"], "left_semi"))
    pairs = A.intersections(sound.select("uid", "biome", "year", "geom", *SP.BOX), A.layer_shapes(t.zone, t.zone_layer)).where("area > 0")
    known = wh.spark.createDataFrame([(b,) for b in BIOMES], "biome string")
    links = t.dataset_zone.withColumnRenamed("id", "link").join(
        t.zone_layer.select(F.col("id").alias("id_loi_loinames"), "id_loi", F.col("gid_loinames").alias("gid")), "id_loi_loinames")
    period = t.period.where("month(end_date) = 7 and day(end_date) = 31").select(
        F.col("id").alias("id_period"), "id_data", F.year("end_date").alias("year"))
    rows = session.cut_lineage(pairs.join(C.dataset_lookup(known, t.dataset), "biome").join(period, ["id_data", "year"])
                               .join(links, ["id_data", "gid"]).select("id_period", "link", "id_loi", "uid", "area"))
    areas = {(r.id_period, r.link): r.area for r in rows.groupBy("id_period", "link").agg(F.sum("area").alias("area")).collect()}
    layers = {(r.id_period, r.id_loi): (r.n, r.area) for r in rows.groupBy("id_period", "id_loi").agg(
        F.count_distinct("uid").alias("n"), F.sum("area").alias("area")).collect()}
    return areas, layers


def _areas(wh):
    pair = ["id_period", "id_data_loi_loinames"]
    rows = wh.features(with_area=True).groupBy(*pair).agg(F.sum("area").alias("area")).where("area > 0")
    return {(r[0], r[1]): r.area for r in rows.collect()}


def test_clean_facts(spark, data_root):
    wh = _warehouse(spark, data_root)
    rows = wh.inputs.features.collect()
    clean = jobs.clean_fact_table(spark, wh.root, RUN, wh.dir)
    bad = wh.quarantined_features()
    problems = jobs.orphan_facts(spark, wh.root).count()
    first = {}
    orphans = {tuple(r)[:4] for r in jobs.orphan_facts(spark, wh.root).collect()}
    for r in rows:
        key = (r.id_period, r.id_data_loi_loinames, r.id_data_class, r.gid_polygon)
        value = (r.created_at, r.geom is None, bytes(r.geom or b""))
        if key not in orphans:
            first[key] = min(first.get(key, value), value)
    got = {tuple(r[c] for c in FX.FACT_KEY): (r.created_at, r.geom is None, bytes(r.geom or b"")) for r in clean.collect()}
    assert got == first and clean.count() == len(first) and clean.columns == list(FX.FACT_KEY[:3]) + ["created_at", "gid_polygon", "geom"]
    assert bad.count() == problems and set(bad.columns) == {*wh.inputs.features.columns, "problem"}
    assert wh.features().count() == len(first)
    again = jobs.clean_fact_table(spark, wh.root, LATER, wh.dir)
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect())) and wh.quarantined_features().count() == problems


def test_earliest_fact_stays(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [(1, 1, 1, "a", late, b"\x00"), (1, 1, 1, "a", early, None), (1, 1, 1, "a", early, b"\xff"), (1, 1, 1, "a", early, b"\x7f\x01"),
            (1, 1, 1, "A", late, None), (1, 1, 1, "a ", late, b"")]
    table = spark.createDataFrame(rows, "id_period long, id_data_loi_loinames long, id_data_class long, gid_polygon string, created_at timestamp, geom binary")
    got = {r.gid_polygon: r.geom for r in FX.earliest_facts(table).collect()}
    assert got == {"a": b"\x7f\x01", "A": None, "a ": b""}
