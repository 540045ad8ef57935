"""Golden overlay cases on small shapes with known answers (plain coordinate units)."""
import pytest
from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import source as S
from canopy.operators import spatial as SP

ZONES = [
    (101, "POLYGON((0 0,10 0,10 10,0 10,0 0))"),
    (102, "POLYGON((10 0,20 0,20 10,10 10,10 0))"),
    (201, "POLYGON((0 0,10 0,0 10,0 0))"),
]
CASES = [
    (1, "POLYGON((1 1,3 1,3 3,1 3,1 1))"),                              # inside
    (2, "POLYGON((8 2,12 2,12 4,8 4,8 2))"),                            # straddles, corner touch
    (3, "POLYGON((20 2,22 2,22 4,20 4,20 2))"),                         # touches along an edge
    (4, "POLYGON((30 30,31 30,31 31,30 31,30 30))"),                    # disjoint
    (5, "POLYGON((7 5,13 5,13 9,7 9,7 5),(9 6,11 6,11 8,9 8,9 6))"),    # hole
    (6, "MULTIPOLYGON(((14 1,15 1,15 2,14 2,14 1)),((16 1,18 1,18 2,16 2,16 1)))"),
    (7, "POLYGON((3 3,7 3,7 7,3 7,3 3))"),                              # cut by a diagonal
    (8, "POLYGON((14 4,16 6,16 4,14 6,14 4))"),                         # invalid bow-tie
]
# (uid, gid) -> (area, covered)
EXPECTED = {
    (1, 101): (4.0, True), (1, 201): (4.0, True),
    (2, 101): (4.0, False), (2, 102): (4.0, False), (2, 201): (0.0, False),
    (3, 102): (0.0, False),
    (5, 101): (10.0, False), (5, 102): (10.0, False),
    (6, 102): (3.0, True),
    (7, 101): (16.0, True), (7, 201): (8.0, False),
    (8, 102): (2.0, True),
}


@pytest.fixture(scope="module")
def shapes(spark):
    polys = spark.createDataFrame(CASES, "uid long, wkt string").select(
        "uid", G.from_text("wkt").alias("geom"))
    zones = spark.createDataFrame(ZONES, "gid long, wkt string").select(
        "gid", F.lit("z").alias("name"), G.from_text("wkt").alias("geom"))
    return S.with_repaired(polys), SP.repaired_zones(zones)


@pytest.mark.parametrize("cell", [1.0, 3.0, 50.0])
def test_overlay_golden(shapes, cell):
    polys, zones = shapes
    over = SP.overlay_pairs(SP.zone_candidates(polys, zones, cell))
    got = {(r.uid, r.gid): (round(r.area, 9), r.covered)
           for r in over.select("uid", "gid", "area", "covered").collect()}
    assert got == EXPECTED


def test_overlay_geometry_is_multipolygon(shapes):
    polys, zones = shapes
    over = SP.overlay_pairs(SP.zone_candidates(polys, zones, 2.0))
    kinds = {r.k for r in over.select(G.describe("ogeom").getField("kind").alias("k")).collect()}
    assert kinds == {"MultiPolygon"}
    empty = over.where(F.col("area") == 0).select(G.describe("ogeom").getField("empty").alias("e"))
    assert all(r.e for r in empty.collect())


def test_bowtie_repairs_to_two_triangles(spark):
    df = spark.createDataFrame([("POLYGON((0 0,2 2,2 0,0 2,0 0))",)], "wkt string")
    r = df.select(G.repair(G.from_text("wkt")).alias("g")).select(
        G.describe("g").alias("d")).first().d
    assert r.kind == "MultiPolygon" and r.parts == 2 and r.valid
    assert abs(r.area - 2.0) < 1e-12


def test_clip_dimension(shapes):
    polys, zones = shapes
    cands = SP.zone_candidates(polys, zones, 2.0).withColumnRenamed("geom", "src")
    got = {(r.uid, r.gid): (r.dim, round(r.area, 9)) for r in cands.select(
        "uid", "gid", F.inline(G.clip("src", "zgeom"))).collect()}
    assert got[(7, 201)] == (2, 8.0)
    assert got[(3, 102)][0] == 1       # edge contact is a line
    assert got[(2, 201)][0] == 0       # corner contact is a point


def test_uncovered_and_majority(shapes):
    polys, zones = shapes
    unc = {r.uid: (round(r.area, 9), round(r.covered_area, 9))
           for r in A.uncovered_area(polys, zones, 2.0).collect()}
    # the 201 triangle overlaps 101, so overlapping zones must count once
    assert unc[7] == (16.0, 16.0)
    assert unc[4] == (1.0, 0.0)
    maj = {r.uid: (r.gid, r.zones) for r in A.majority_zone(polys, zones, 2.0).collect()}
    assert maj[2] == (101, 2)       # tie between 101 and 102 goes to the smaller gid
    assert maj[4] == (None, 0)


def test_subdivide_keeps_area_and_cap(spark):
    ring = ",".join(f"{x} 0" for x in range(0, 40)) + "," + ",".join(
        f"40 {y}" for y in range(0, 40)) + "," + ",".join(
        f"{x} 40" for x in range(40, 0, -1)) + "," + ",".join(f"0 {y}" for y in range(40, -1, -1))
    df = spark.createDataFrame([(f"POLYGON(({ring}))",)], "wkt string").select(
        F.lit("b").alias("biome"), F.lit(2020).alias("year"), F.lit(1).cast("long").alias("gid"),
        G.from_text("wkt").alias("geom"))
    from canopy.plans.ingest import subdivide
    pieces = subdivide(df, 16).collect()
    assert len(pieces) > 1
    assert max(p.vertices for p in pieces) <= 16
    assert abs(sum(p.area for p in pieces) - 1600.0) < 1e-9
    whole = subdivide(df, 1000).collect()
    assert len(whole) == 1


def test_ellipsoid_area_of_one_degree_cell(spark):
    df = spark.createDataFrame([("POLYGON((0 0,1 0,1 1,0 1,0 0))",)], "wkt string")
    km2 = df.select(G.ellipsoid_area_km2(G.from_text("wkt")).alias("a")).first().a
    # a 1 x 1 degree cell at the equator on GRS80 is about 12,308 km2
    assert abs(km2 - 12308.8) / 12308.8 < 1e-3


def test_dissolve_counts_overlap_once(spark, shapes):
    _, zones = shapes
    # made-up polygons: two 2x2 squares overlapping in a 1x2 strip, both inside zone 101
    df = spark.createDataFrame(
        [(1, 2020, "POLYGON((1 1,3 1,3 3,1 3,1 1))"), (2, 2020, "POLYGON((2 1,4 1,4 3,2 3,2 1))")],
        "uid long, year int, wkt string").select("uid", "year", G.from_text("wkt").alias("geom"))
    polys = S.with_repaired(df)
    out = {r.gid: (round(r.area, 9), r.polygons) for r in A.dissolve(polys, zones, 2.0).collect()}
    assert out[101] == (6.0, 2)
    assert out[201] == (6.0, 2)
