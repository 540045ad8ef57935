"""Land counted once, clearing near zones and where layers meet, against counts of small squares."""
import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import spatial as SP
from tests.shapes import UNIT, polygons, random_box, squares, wkt

AREA = UNIT * UNIT


def near(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key


@pytest.fixture(scope="module")
def clearing():
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "b"]), 2000 + rng.randrange(6), random_box(rng, 60, 25)) for i in range(90)]
    return rows + [(100 + i, "a", 2003, (0, 0, 4, 3)) for i in range(40)] + [(200, "a", 2002, (-300, -200, 400, 500))]


def test_land_is_counted_once(spark, clearing, monkeypatch):
    monkeypatch.setattr(A, "LAND_TARGET", 8)               # cells are refined
    seen, want = defaultdict(set), {}
    for biome in "ab":
        for year in sorted({y for _, b, y, _ in clearing if b == biome}):
            land = squares(*(box for _, b, y, box in clearing if (b, y) == (biome, year)))
            want[biome, year] = (len(land - seen[biome]) * AREA, len(land & seen[biome]) * AREA, len(land | seen[biome]) * AREA)
            seen[biome] |= land
    rows = [(i, b, y, wkt(box)) for i, b, y, box in clearing]
    got = A.clearing_increment(polygons(spark, rows)).collect()
    near({(r.biome, r.year): (r.new_area, r.repeat_area, r.total_area) for r in got}, want)
    again = A.clearing_increment(polygons(spark, rows + [(i + 1000, b, y, w) for i, b, y, w in rows])).collect()
    near({(r.biome, r.year): (r.new_area, r.repeat_area, r.total_area) for r in again}, want)


def _gap(a, b) -> float:
    dx, dy = (max(b[i] - a[i + 2], a[i] - b[i + 2], 0) for i in (0, 1))
    return (dx * dx + dy * dy) ** 0.5 * UNIT


def test_clearing_around_zones(spark, clearing):
    rng = random.Random(9)
    zones = {i: random_box(rng, 70, 40) for i in range(12)}
    hole = (10, 10, 30, 30)
    inside = [(301, "a", 2001, (12, 12, 14, 15)), (302, "a", 2001, (10, 10, 12, 12)), (303, "a", 2001, (8, 12, 12, 14)),
              (304, "a", 2001, (19, 19, 20, 20))]
    rows = clearing[:90] + inside
    for d in (0.0, 0.25, 1.0):
        want = defaultdict(lambda: [0, 0.0])
        for _, biome, year, box in rows:
            size = len(squares(box)) * AREA
            for gid, zone in zones.items():
                if not squares(box) & squares(zone) and _gap(box, zone) <= d:
                    want[biome, gid, year][0] += 1
                    want[biome, gid, year][1] += size
            if not squares(box) & squares((0, 0, 40, 40), hole=hole):
                sides = min(box[0] - hole[0], box[1] - hole[1], hole[2] - box[2], hole[3] - box[3]) * UNIT
                if (sides if sides >= 0 else _gap(box, (0, 0, 40, 40))) <= d:
                    want[biome, 99, year][0] += 1
                    want[biome, 99, year][1] += size
        shapes = polygons(spark, [(g, "", 0, wkt(z)) for g, z in zones.items()] + [(99, "", 0, wkt((0, 0, 40, 40), hole=hole))], "z")
        got = A.loss_around_zones(polygons(spark, [(i, b, y, wkt(box)) for i, b, y, box in rows]), shapes, d).collect()
        near({(r.biome, r.gid, r.year): [r.polygons, r.area] for r in got}, dict(want))


def test_where_layers_meet(spark, clearing):
    rng = random.Random(10)
    zones = {i: random_box(rng, 60, 45) for i in range(14)}
    layers = {1: [0, 1, 2, 3, 4, 5, 6, 6], 2: [5, 6, 7, 8, 9, 10, 11, 12, 13]}
    zone = polygons(spark, [(g, "", 0, wkt(z)) for g, z in zones.items()], "z").select("gid", F.lit("n").alias("name"), F.col("zgeom").alias("geom"))
    links = spark.createDataFrame([(n, layer, g) for layer, gids in layers.items() for n, g in enumerate(gids)],
                                  "id long, id_loi long, gid_loinames long")
    want = defaultdict(lambda: [0.0, 0])
    for _, biome, year, box in clearing:
        for a in set(layers[1]):
            for b in layers[2]:
                shared = len(squares(box) & squares(zones[a]) & squares(zones[b]))
                if shared:
                    want[biome, year, a, b][0] += shared * AREA
                    want[biome, year, a, b][1] += 1
    polys = polygons(spark, [(i, b, y, wkt(box)) for i, b, y, box in clearing])
    got = {(r.biome, r.year, r.gid_a, r.gid_b): [r.area, r.polygons] for r in A.cross_layer_area(polys, zone, links, 1, 2).collect()}
    near(got, dict(want))
    swapped = {(r.biome, r.year, r.gid_b, r.gid_a): [r.area, r.polygons] for r in A.cross_layer_area(polys, zone, links, 2, 1).collect()}
    near(swapped, got)


def test_dissolved_zones_hold_each_place_once(spark, clearing):
    zone = (-20, -20, 45, 50)
    shapes = polygons(spark, [(1, "", 0, wkt(zone))], "z")
    want = defaultdict(list)
    for _, _, year, box in clearing:
        if squares(box) & squares(zone):
            want[year].append(box)
    got = A.dissolve(polygons(spark, [(i, b, y, wkt(box)) for i, b, y, box in clearing]), shapes).collect()
    near({r.year: (r.area, r.polygons) for r in got},
         {y: (len(squares(*boxes) & squares(zone)) * AREA, len(boxes)) for y, boxes in want.items()})


def _boxes(spark, rows, names):
    return spark.createDataFrame([(i, *map(float, b)) for i, b in enumerate(rows)], "id long, " + ", ".join(f"{n} double" for n in names))


def _meet(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def test_very_wide_boxes_make_few_rows_and_meet_all_others(spark):
    rng = random.Random(11)
    sizes = [0, 1, 3, 30, 700, 90_000, 5e6]
    left, right = ([(x, y, x + rng.choice(sizes), y + rng.choice(sizes))
                    for x, y in ((rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(n))] for n in (150, 120))
    a = _boxes(spark, left, SP.BOX).withColumnRenamed("id", "uid")
    b = _boxes(spark, right, SP.ZBOX).withColumnRenamed("id", "gid")
    got = [(r.uid, r.gid) for r in SP.box_pairs(a, b, 1.0).select("uid", "gid").collect()]
    assert len(got) == len(set(got)) and set(got) == {(i, j) for i, x in enumerate(left) for j, y in enumerate(right) if _meet(x, y)}
    rows = SP._level_cells(b, SP.ZBOX, 1.0, F.sequence(F.lit(0), F.lit(SP.TOP_LEVEL)), 2, 1).groupBy("gid").count()
    assert rows.agg(F.max("count")).first()[0] <= 2 * (SP.SPAN + 1) ** 2 + 8 * SP.TOP_LEVEL


def test_wide_boxes_over_a_crowded_cell(spark):
    rng = random.Random(12)
    boxes = [(x, y, x + 0.001, y + 0.001) for x, y in ((rng.random() * 0.2, rng.random() * 0.2) for _ in range(600))]
    boxes += [(0.0, 0.0, 0.2, 0.2), (0.05, 0.01, 0.4, 0.12), (-0.3, -0.3, 0.01, 0.01), (0.1, 0.1, 0.13, 0.12)]
    polys = _boxes(spark, boxes, SP.BOX).withColumnRenamed("id", "uid")
    got = [(r.uid, r.b_uid) for r in SP.self_pairs(polys, target=4).select("uid", "b_uid").collect()]
    want = {(i, j) for i, a in enumerate(boxes) for j, b in enumerate(boxes) if i < j and _meet(a, b)}
    assert len(got) == len(set(got)) and set(got) == want
    crowded = SP.crowded_cells(polys, SP.BOX, SP.POLYGON_CELL_SIZE, target=4)
    rows = SP.fine_cells(polys, SP.BOX, SP.POLYGON_CELL_SIZE, crowded, meet=(1, 2)).groupBy("uid").count()
    assert rows.agg(F.max("count")).first()[0] < 200


def test_fronts_lead_back_to_their_first_year(spark):
    rng = random.Random(13)
    rows = [(i, rng.choice("ab"), 2000 + rng.randrange(12), random_box(rng, 50, 6)) for i in range(160)]
    rows += [(500 + i, "a", 2000 + i, (200 + 3 * i, 0, 202 + 3 * i, 2)) for i in range(12)]        # a long chain
    for d in (UNIT, 0.0):
        front = {}
        for i, biome, year, box in sorted(rows, key=lambda r: r[2]):
            older = [front[j] for j, b, y, other in rows if b == biome and y < year and _gap(box, other) <= d]
            front[i] = min([year, *older])
        want = defaultdict(lambda: [0, 0.0])
        for i, biome, year, box in rows:
            want[biome, year, front[i]][0] += 1
            want[biome, year, front[i]][1] += len(squares(box)) * AREA
        got = A.clearing_fronts(polygons(spark, [(i, b, y, wkt(box)) for i, b, y, box in rows]), d).collect()
        near({(r.biome, r.year, r.front_year): [r.polygons, r.area] for r in got}, dict(want))


def test_reports_as_they_were_given(spark):
    rng = random.Random(14)
    rows = []
    for uid in range(70):
        for _ in range(rng.randint(1, 5)):
            at = dt.datetime(2010 + rng.randrange(7), rng.randint(1, 12), rng.randint(1, 28), rng.randrange(24))
            shape = rng.choice([None, wkt(random_box(rng, 9, 5)), wkt(random_box(rng, 9, 5)), "MULTIPOLYGON EMPTY"])
            rows.append((uid, rng.choice("ab"), rng.choice(["d2008", "d2009", "d2009", "r2009"]), rng.choice([4674, 4674, 4326]), at, shape))
    rows = list({(r[0], r[4]): r for r in rows}.values())
    table = spark.createDataFrame(rows + rows[:9], "uid long, biome string, class_name string, srid int, updated_at timestamp, wkt string")
    table = session.cut_lineage(table.withColumn("geom", G.from_text(F.col("wkt"))))
    size = {r.wkt: r.area for r in table.where("wkt is not null").select("wkt", G.area(F.col("geom")).alias("area")).collect()}
    want, before = {}, {}
    for report in range(2010, max(r[4].year for r in rows) + 1):
        latest = {}
        for r in sorted(rows, key=lambda r: r[4]):
            if r[4].year <= report:
                latest[r[0]] = r
        now = defaultdict(dict)
        for r in latest.values():
            if r[2][0] == "d" and r[3] == 4674 and size.get(r[5]):
                now[r[1], int(r[2][1:])][r[0]] = size[r[5]]
        for key in now.keys() | before.keys():
            a, b = now.get(key, {}), before.get(key, {})
            want[(*key, report)] = [len(a), sum(a.values()), sum(a[u] for u in a.keys() - b.keys()),
                                    sum(a[u] - b[u] for u in a.keys() & b.keys()), sum(b[u] for u in b.keys() - a.keys())]
        before = {k: now.get(k, {}) for k in now.keys() | before.keys()}
    got = {(r.biome, r.year, r.report_year): [r.polygons, r.area, r.added, r.changed, r.removed] for r in A.restated_totals(table).collect()}
    near(got, want)
