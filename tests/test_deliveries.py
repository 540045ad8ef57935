"""Source deliveries: tables per biome, partial revisions, equal shapes and the zone figures built on them."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy import jobs
from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import catalog as C
from canopy.operators import source as S
from canopy.plans import ingest as I
from canopy.plans.store import Warehouse
from canopy.sources.tables import SCHEMAS, read_table

ZYA = "biome string, id_loi long, gid long, year int, area double"


def _source(spark, rows):
    """Source rows from (uid, day of January 2024, class, WKT)."""
    made = [(u, "amazon", c, "PA", "s", dt.date(2024, 1, 1), 1.0, S.SRID, dt.datetime(2024, 1, d), None, w)
            for u, d, c, w in rows]
    names = SCHEMAS["yearly_deforestation"]
    frame = spark.createDataFrame(made, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in names) + ", wkt string")
    return frame.withColumn("geom", G.from_text(F.col("wkt"))).drop("wkt")


def test_biomes_come_from_their_own_tables(spark, data_root, tmp_path):
    every = read_table(spark, f"{data_root}/sf0.001", "yearly_deforestation")
    for biome in ("amazon", "cerrado"):
        every.where(F.col("biome") == biome).write.parquet(f"{tmp_path}/{biome}_polygons.parquet")
    wanted = [(b, 2020, f"{b}_polygons") for b in ("amazon", "cerrado")]
    got = I.extract(Warehouse(spark, str(tmp_path), str(tmp_path / "wh")),
                    spark.createDataFrame(wanted, "biome string, year int, source_table string"))
    expected = every.where("biome in ('amazon', 'cerrado') and class_name = 'd2020'").count()
    assert expected and got.count() == expected


def test_first_configured_row_names_the_table(spark):
    rows = spark.createDataFrame([("amazon", None, "a"), (" amazon", 2020, "b"), ("amazon", 2020, "c")],
                                 "biome string, year int, source_table string").coalesce(1)
    assert [tuple(r) for r in C.source_tables(rows).collect()] == [("amazon", "b")]


def test_versions_outlive_partial_deliveries(spark, tmp_path, monkeypatch):
    square = "MULTIPOLYGON(((0 0,1 0,1 1,0 1,0 0)))"
    deliveries = [[(1, 1, "d2020", square), (1, 2, "d2021", square), (2, 1, "d2020", square)],
                  [(1, 3, "d2022", square)], [(1, 3, "d2022", square), (3, 1, "d2020", square)]]
    for rows in deliveries:
        source = _source(spark, rows)
        monkeypatch.setattr(Warehouse, "source", lambda self, source=source: source)
        got = jobs.latest_source_revision(spark, str(tmp_path), str(tmp_path / "wh"))
    assert {r.uid: (r.class_name, r.versions) for r in got.collect()} == {
        1: ("d2022", 3), 2: ("d2020", 1), 3: ("d2020", 1)}


@pytest.mark.parametrize("block", [1000, 1])
def test_equal_shapes(spark, monkeypatch, block):
    monkeypatch.setattr(A, "PAIR_BLOCK", block)
    shapes = ["MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)))",
              "MULTIPOLYGON(((2 2,0 2,0 0,1 0,2 0,2 1,2 2)))",       # points along the edges
              "POLYGON((2 0,2 2,2 2,0 2,0 0,2 0))",
              "MULTIPOLYGON(((0 0,2 0,2 2,0 0)))",
              "MULTIPOLYGON(((5 5,5 5,5 5,5 5)))", "MULTIPOLYGON(((5 5,5 5,5 5,5 5,5 5)))"]
    rows = _source(spark, [(i, 1, f"d202{i % 2}", w) for i, w in enumerate(shapes)])
    got = {tuple(r) for r in A.duplicate_polygons(rows).collect()}
    assert got == {(0, 1, False), (0, 2, True), (1, 2, False), (4, 5, False)}


def test_only_polygons_are_multi_part(spark):
    rows = _source(spark, [(1, 1, "d2020", "MULTIPOINT((0 0),(1 1))"),
                           (2, 1, "d2020", "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((5 5,6 5,6 6,5 5)))"),
                           (3, 1, "d2020", "MULTIPOLYGON(((0 0,1 1,1 0,0 1,0 0)))"), (4, 1, "d2020", None)])
    r = S.quality_report(rows.unionAll(rows.where("uid = 4"))).first()
    assert (r.rows, r.repeated, r.null_geom, r.not_multi, r.invalid, r.multi_part) == (5, 1, 2, 1, 1, 1)


def test_zone_figures_over_years(spark):
    zya = spark.createDataFrame([("b", 1, 7, 2020, 4.0), ("b", 1, 7, 2022, 1.0), ("b", 1, 8, 2022, 3.0)], ZYA)
    last = spark.createDataFrame([("b", 2023)], "biome string, last_year int")
    total = {(r.gid, r.year): (r.area, r.cumulative) for r in A.cumulative_loss(zya, last).collect()}
    assert total == {(7, 2020): (4, 4), (7, 2021): (0, 4), (7, 2022): (1, 5), (7, 2023): (0, 5),
                     (8, 2022): (3, 3), (8, 2023): (0, 3)}
    change = {(r.gid, r.year): (r.change, r.pct_change) for r in A.year_over_year(zya).collect()}
    assert change == {(7, 2020): (4, None), (7, 2021): (-4, -1), (7, 2022): (1, None), (7, 2023): (-1, -1),
                      (8, 2022): (3, None), (8, 2023): (-3, -1)}
    assert [(r.year, r.gid) for r in A.top_zones(zya, 1).orderBy("year").collect()] == [(2020, 7), (2022, 8)]
