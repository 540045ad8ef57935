"""Analytics against brute-force versions and invariants on the small tables."""
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy import jobs
from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import source as S
from canopy.sources import tables as TB


@pytest.fixture(scope="module")
def small(spark, data_root):
    t = TB.Tables(spark, f"{data_root}/sf0.001")
    return t, S.current_clearing(t.yearly_deforestation).cache()


def test_tiling_layers_keep_area(spark, data_root):
    for layer in (1, 2):
        rows = jobs.tiling_layer_check(spark, f"{data_root}/sf0.001", layer).collect()
        assert rows and all(r.ok for r in rows)


def test_stream_equals_batch(spark, data_root):
    root = f"{data_root}/sf0.001"
    batch = sorted((r.biome, r.id_loi, r.gid, r.year, round(r.area, 12), r.polygons)
                   for r in jobs.zone_year_area(spark, root).collect())
    stream = sorted((r.biome, r.id_loi, r.gid, r.year, round(r.area, 12), r.polygons)
                    for r in jobs.streaming_zone_totals(spark, root).collect())
    assert stream == batch


def _brute_pairs(polys):
    a = polys.select("uid", "biome", "year", "geom")
    b = polys.select(F.col("uid").alias("u2"), F.col("biome").alias("b2"),
                     F.col("year").alias("y2"), F.col("geom").alias("g2"))
    return (a.crossJoin(b).where((F.col("uid") < F.col("u2")) & (F.col("biome") == F.col("b2"))
                                 & (F.col("year") == F.col("y2")))
            .select("uid", "u2", F.inline(G.relate("geom", "g2"))))


def test_overlaps_and_clusters_match_brute_force(spark, small):
    _, polys = small
    pairs = _brute_pairs(polys).collect()
    overl = sorted((r.uid, r.u2, round(r.area, 12)) for r in pairs if r.area > 0)
    got = sorted((r.uid_a, r.uid_b, round(r.overlap_area, 12))
                 for r in A.overlapping_polygons(polys).collect())
    assert got == overl
    parent = {r.uid: r.uid for r in polys.select("uid").collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in pairs:
        a, b = find(r.uid), find(r.u2)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {}
    for u in parent:
        comp.setdefault(find(u), []).append(u)
    expected = {u: (min(m), len(m)) for m in comp.values() for u in m}
    got = {r.uid: (r.cluster, r.size) for r in A.polygon_clusters(polys).collect()}
    assert got == expected


def test_nearest_zone_matches_brute_force(spark, small):
    t, polys = small
    shapes = A.layer_shapes(t.zone, t.zone_layer, 3)
    got = {r.uid: (r.gid, round(r.distance, 12))
           for r in A.nearest_zone(polys, shapes, start_radius=0.05).collect()}
    dist = (polys.select("uid", "geom").crossJoin(shapes.select("gid", "zgeom"))
            .select("uid", "gid", G.distance("geom", "zgeom").alias("d")).collect())
    best = {}
    for r in dist:
        cur = best.get(r.uid)
        if cur is None or (r.d, r.gid) < (cur[1], cur[0]):
            best[r.uid] = (r.gid, r.d)
    expected = {u: (g, round(d, 12)) for u, (g, d) in best.items() if d > 0}
    assert got == expected


def test_dissolve_never_exceeds_sum(spark, data_root):
    root = f"{data_root}/sf0.001"
    zya = {}
    for r in jobs.zone_year_area(spark, root).where("id_loi = 1").collect():
        zya[(r.gid, r.year)] = zya.get((r.gid, r.year), 0.0) + r.area
    for r in jobs.dissolve_zone_year(spark, root, 1).collect():
        assert r.area <= zya[(r.gid, r.year)] + 1e-12


def test_hotspot_keeps_area(spark, small):
    _, polys = small
    total = polys.agg(F.sum("geom_area")).first()[0]
    grid = A.hotspot_grid(polys).agg(F.sum("area")).first()[0]
    assert abs(total - grid) <= 1e-9 * total


def test_quantiles_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    cur = S.latest_source_revision(TB.Tables(spark, root).yearly_deforestation)
    values = {}
    for r in A.clearing_rows(cur).where("area_km IS NOT NULL").collect():
        values.setdefault((r.biome, r.year), []).append(r.area_km)
    rows = jobs.approx_area_quantiles(spark, root).collect()
    assert {(r.biome, r.year) for r in rows} == set(values)
    for r in rows:
        v = sorted(values[(r.biome, r.year)])
        n = len(v)
        assert r.polygons == n
        assert r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, y in enumerate(v) if y == x]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("target", [1, 2, 1000])
def test_self_pairs_do_not_depend_on_refinement(spark, small, target):
    from canopy.operators import spatial as SP
    _, polys = small
    base = polys.select("uid", "biome", "year", "geom", *SP.BOX)
    a = base.select("uid", "biome", "year", *SP.BOX)
    b = base.select(F.col("uid").alias("u2"), F.col("biome").alias("b2"),
                    F.col("year").alias("y2"), *[F.col(c).alias(z) for c, z in zip(SP.BOX, SP.ZBOX)])
    brute = sorted((r.uid, r.u2) for r in a.crossJoin(b).where(
        (F.col("uid") < F.col("u2")) & (F.col("biome") == F.col("b2")) & (F.col("year") == F.col("y2"))
        & (F.col("xmin") <= F.col("zxmax")) & (F.col("zxmin") <= F.col("xmax"))
        & (F.col("ymin") <= F.col("zymax")) & (F.col("zymin") <= F.col("ymax"))).collect())
    got = sorted((r.uid, r.b_uid) for r in SP.self_pairs(base, 0.25, ("biome", "year"), target)
                 .select("uid", "b_uid").collect())
    assert got == brute


def test_bbox_join_equals_plain_box_test(spark, data_root):
    root = f"{data_root}/sf0.001"
    t = TB.Tables(spark, root)
    got = sorted((r.uid, r.updated_at, r.gid) for r in jobs.bbox_join(spark, root, 1).collect())
    polys = jobs._polygon_rows(t)
    zones = (t.zone.where(F.col("geom").isNotNull())
             .join(t.zone_layer.where("id_loi = 1").select(F.col("gid_loinames").alias("gid")),
                   "gid", "left_semi")
             .select("gid", G.describe("geom").alias("d")).where(~F.col("d.empty")))
    brute = polys.crossJoin(zones).where(
        (F.col("xmin") <= F.col("d.xmax")) & (F.col("d.xmin") <= F.col("xmax"))
        & (F.col("ymin") <= F.col("d.ymax")) & (F.col("d.ymin") <= F.col("ymax")))
    expected = sorted((r.uid, r.updated_at, r.gid) for r in brute.select(
        "uid", "updated_at", "gid").collect())
    assert got == expected


def test_clusters_on_a_long_chain(spark):
    import random
    # made-up shapes: a chain of 40 unit squares touching edge to edge, uids shuffled, plus
    # one lone square far away
    uids = list(range(100, 140))
    random.Random(7).shuffle(uids)
    rows = [(u, "b", 2020, f"POLYGON(({i} 0,{i + 1} 0,{i + 1} 1,{i} 1,{i} 0))")
            for i, u in enumerate(uids)]
    rows.append((5, "b", 2020, "POLYGON((100 100,101 100,101 101,100 101,100 100))"))
    df = spark.createDataFrame(rows, "uid long, biome string, year int, wkt string").select(
        "uid", "biome", "year", G.from_text("wkt").alias("geom"))
    polys = S.with_repaired(df)
    got = {r.uid: (r.cluster, r.size) for r in A.polygon_clusters(polys, cell_size=4.0).collect()}
    assert got[5] == (5, 1)
    assert all(got[u] == (100, 40) for u in uids)


def test_piece_size_profile_matches_brute_force(spark):
    rows = [("amazon", 2020, 1, 4), ("amazon", 2020, 1, 7), ("amazon", 2020, 2, 8),
            ("amazon", 2020, 2, 8), ("amazon", 2020, 3, 15), ("amazon", 2020, 3, 16),
            ("amazon", 2021, 4, 255), ("amazon", 2021, 4, 256), ("cerrado", 2020, 5, 1),
            ("cerrado", 2020, 5, None), ("cerrado", 2020, 6, 1 << 20), ("cerrado", 2020, 6, 0)]
    pieces = spark.createDataFrame(rows, "biome string, year int, gid long, vertices int")
    got = {(r.biome, r.year, r.band_lo): (r.band_hi, r.pieces, r.polygons, round(r.share, 12))
           for r in A.piece_size_profile(pieces).collect()}

    def band(v):
        if v is None or v <= 0:
            return None
        lo = 1
        while lo * 2 <= v:
            lo *= 2
        return lo

    groups = {}
    for b, y, g, v in rows:
        groups.setdefault((b, y, band(v)), []).append(g)
    totals = {}
    for (b, y, _), gs in groups.items():
        totals[(b, y)] = totals.get((b, y), 0) + len(gs)
    want = {k: (None if k[2] is None else 2 * k[2] - 1, len(gs), len(set(gs)),
                round(len(gs) / totals[k[:2]], 12)) for k, gs in groups.items()}
    assert got == want


def test_piece_size_profile_covers_every_piece(spark, data_root):
    root = f"{data_root}/sf0.001"
    profile = jobs.piece_size_profile(spark, root, 64).collect()
    pieces = jobs.subdivide(spark, root, 64)
    assert sum(r.pieces for r in profile) == pieces.count()
    assert all(r.band_lo is None or r.band_lo <= 64 for r in profile)
