"""Land where many polygons lie close together, and shapes with very many points."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import spatial as SP


def square(x: float, y: float, side: float) -> str:
    ring = [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    return "POLYGON((" + ",".join(f"{a} {b}" for a, b in ring) + "))"


def star(points: int) -> str:
    """A ring around the origin whose radius jumps between 0.2 and 0.3."""
    ring = [(r * math.cos(a), r * math.sin(a)) for k in range(points)
            for r, a in [((0.2, 0.3)[k % 2], 2 * math.pi * k / points)]]
    return "POLYGON((" + ",".join(f"{a} {b}" for a, b in [*ring, ring[0]]) + "))"


def polygons(spark, rows):
    """(uid, year, wkt) as clearing polygons of one biome."""
    df = spark.createDataFrame(rows, "uid long, year int, wkt string").withColumn("biome", F.lit("amazon"))
    df = SP.with_box(df.withColumn("geom", G.repair(G.from_text(F.col("wkt")))))
    return df.withColumn("geom_area", G.area(F.col("geom"))).drop("wkt")


def test_union_of_small_shapes_and_one_with_many_points(spark):
    # Squares in the star's middle add nothing, those beyond its points all their area.
    inside = [square(-0.1 + k * 0.002, 0, 0.01) for k in range(100)]
    apart = [square(1 + k * 0.02, 0, 0.01) for k in range(100)]
    df = spark.createDataFrame([(w,) for w in [*inside, star(2000), *apart]], "wkt string").select(G.from_text(F.col("wkt")).alias("geom"))
    alone = df.where(G.area(F.col("geom")) > 0.01).agg(G.area(G.union_agg(F.col("geom")))).first()[0]
    both = df.agg(G.area(G.union_agg(F.col("geom")))).first()[0]
    assert abs(both - alone - 100 * 0.0001) < 1e-12


def test_cells_are_refined_for_shapes_with_many_points(spark):
    polys = polygons(spark, [(1, 2010, star(4000)), (2, 2011, square(0.05, 0.05, 0.02))])
    by_size = SP.crowded_cells(polys, SP.BOX, 0.25, ["biome"], 4096, 5, F.length("geom"))
    assert by_size.count() > 0 and SP.crowded_cells(polys, SP.BOX, 0.25, ["biome"], 4096, 5).count() == 0
    rows = {r.year: r for r in A.clearing_increment(polys).collect()}
    assert rows[2011].new_area < 1e-12 and abs(rows[2011].repeat_area - 0.0004) < 1e-12


def test_each_pair_of_a_crowded_spot_is_met_once_and_shapes_travel_in_blocks(spark):
    rows = [(k, 2001 + k % 3, square(0.1 + k * 1e-5, 0.1, 0.02)) for k in range(60)]
    polys = polygons(spark, rows).drop("geom_area")
    groups = SP.gathered(polys, on=("biome",), block=16).cache()
    assert groups.agg(F.max(F.size("members"))).first()[0] < 60
    pairs = groups.select(F.inline(G.overlaps(F.col("members"), F.col("place")))).select("uid_a", "uid_b").collect()
    assert len(pairs) == 60 * 59 // 2 == len({frozenset(p) for p in pairs})


def test_shapes_are_not_copied_for_every_pair(spark):
    polys = polygons(spark, [(k, 2001 + k % 20, square(0.1 + k * 1e-5, 0.1, 0.02)) for k in range(200)])
    members = SP.gathered(polys.drop("geom_area"), on=("biome",)).agg(F.sum(F.size("members"))).first()[0]
    assert members <= 4 * 200
    assert A.overlapping_polygons(polys).count() == 20 * 10 * 9 // 2
    assert {(r.cluster, r.size) for r in A.polygon_clusters(polys).collect()} == {(k, 10) for k in range(20)}
    assert {r.front_year for r in A.clearing_fronts(polys, 0.01).collect()} == {2001}


def test_fronts_follow_chains_across_cells(spark):
    # Each polygon lies near the one of the year before; the last one is far from all.
    rows = [(k, 2001 + k, square(0.01 + 0.1 * k, 0.1, 0.095)) for k in range(12)] + [(50, 2009, square(5, 5, 0.1))]
    rows.append((51, 2000, square(9, 9, 0.1)))
    got = {(r.year, r.front_year, r.polygons) for r in A.clearing_fronts(polygons(spark, rows), 0.01).collect()}
    assert got == {(2001 + k, 2001, 1) for k in range(12)} | {(2009, 2009, 1), (2000, 2000, 1)}


def test_shapes_with_very_many_points_are_united_once_with_the_whole_zone(spark):
    # Stars beside each other and squares around them: every place counts once.
    rows = [(1, 2010, star(1200)), *[(k, 2010, square(-0.3 + k * 0.01, -0.3, 0.02)) for k in range(2, 60)],
            (60, 2010, square(-0.05, -0.05, 0.1))]
    parts = polygons(spark, rows).select(F.lit(7).alias("gid"), "year", F.col("geom").alias("part"), "xmin", "ymin")
    assert parts.where(F.length("part") > A.UNION_LARGE).count() == 1
    got = A.united(parts).select("n", G.area(F.col("part")).alias("area"), G.describe(F.col("part")).alias("i")).collect()
    strip = (0.02 + 57 * 0.01) * 0.02
    star_area = spark.createDataFrame([(star(1200),)], "w string").select(G.area(G.from_text("w"))).first()[0]
    shared = (spark.createDataFrame([(star(1200), "POLYGON((-0.28 -0.3,0.31 -0.3,0.31 -0.28,-0.28 -0.28,-0.28 -0.3))")], "a string, b string")
              .select(G.area(G.intersection_polygons(G.from_text("a"), G.from_text("b")))).first()[0])
    assert len(got) == 1 and got[0].n == 60 and got[0].i.valid
    assert abs(got[0].area - (star_area + strip - shared)) < 1e-9


def test_jagged_shapes_with_holes_are_cut_without_loss(spark):
    # Corners at 0 lie on the first cut; the hole is crossed by it.
    hole = "(-0.1 -0.05,0.15 -0.05,0.15 0.07,-0.1 0.07,-0.1 -0.05)"
    shapes = [star(3000), star(3001), star(3001)[:-1] + "," + hole + ")"]
    df = spark.createDataFrame(list(enumerate(shapes)), "id int, w string").select("id", G.from_text(F.col("w")).alias("geom"))
    whole = {r.id: r.area for r in df.select("id", G.area(F.col("geom")).alias("area")).collect()}
    pieces = df.select("id", F.explode(G.subdivide(F.col("geom"), 64)).alias("p")).select("id", "p", G.describe(F.col("p")).alias("i")).cache()
    assert pieces.where("i.vertices > 64 or not i.valid").isEmpty()
    for r in pieces.groupBy("id").agg(F.sum("i.area").alias("area"), G.union_agg(F.col("p")).alias("u")).select(
            "id", "area", G.area(F.col("u")).alias("once")).collect():
        assert abs(r.area - whole[r.id]) < 1e-12 and abs(r.once - whole[r.id]) < 1e-9


def test_measuring_a_shape_does_not_test_its_validity(spark):
    df = spark.createDataFrame([(star(100),)], "w string").select(G.from_text(F.col("w")).alias("geom"))
    r = df.select(G.measure(F.col("geom")).alias("m"), G.describe(F.col("geom")).alias("d")).first()
    assert r.m.valid is None and r.d.valid
    assert {k: v for k, v in r.m.asDict().items() if k != "valid"} == {k: v for k, v in r.d.asDict().items() if k != "valid"}
