"""Overlay of rectangles derived from the orders table against four zone layers derived from
the nation table. The shapes live on an integer grid, so every intersection area has a closed
form that DuckDB computes without geometry; the engine must find the same pairs and areas
from the real shapes (including touch-only pairs and triangle zones, where a box test alone
is wrong)."""
import pytest
from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import source as S
from canopy.operators import spatial as SP
from tests.compare import duckdb

PREFIX = """
WITH src AS (
  SELECT uid, id_data, class_name, x0, y0, x0 + w AS x1, y0 + h AS y1
  FROM (SELECT o_orderkey AS uid, o_custkey % 5 + 1 AS id_data,
               'd' || CAST(year(o_orderdate) AS STRING) AS class_name,
               (o_orderkey * 37) % 1009 AS x0, (o_orderkey * 91 + o_custkey) % 1013 AS y0,
               1 + o_orderkey % 23 AS w, 1 + o_custkey % 17 AS h
        FROM orders) t
), tile AS (
  SELECT n_nationkey AS k, n_nationkey % 5 AS i, CAST(floor(n_nationkey / 5) AS INT) AS j FROM nation
), zone AS (
  SELECT gid, id_loi, tri, x0, y0, x0 + side AS x1, y0 + side AS y1, side
  FROM (SELECT 1000 + k AS gid, 1 AS id_loi, false AS tri, 200 * i AS x0, 200 * j AS y0, 200 AS side FROM tile
        UNION ALL
        SELECT 2000 + 25 * a.k + b.k, 2, false, 200 * a.i + 40 * b.i, 200 * a.j + 40 * b.j, 40
        FROM tile a CROSS JOIN tile b
        UNION ALL
        SELECT 3000 + k, 3, false, (k * 137) % 850, (k * 311) % 850, 150 FROM tile
        UNION ALL
        SELECT 4000 + k, 4, true, 200 * i, 200 * j, 200 FROM tile) t
)
"""

CLIPPED = """
, pair AS (
  SELECT s.uid, z.gid, z.id_loi, z.tri,
         least(s.x1, z.x1) - greatest(s.x0, z.x0) AS w,
         least(s.y1, z.y1) - greatest(s.y0, z.y0) AS h,
         z.x0 + z.y0 + z.side - greatest(s.x0, z.x0) - greatest(s.y0, z.y0) AS d
  FROM src s JOIN zone z ON s.x0 <= z.x1 AND z.x0 <= s.x1 AND s.y0 <= z.y1 AND z.y0 <= s.y1
)
SELECT uid, gid, id_loi,
       CAST(CASE WHEN tri THEN (pow(d, 2) - pow(greatest(d - w, 0), 2) - pow(greatest(d - h, 0), 2)
                                + pow(greatest(d - w - h, 0), 2)) / 2
                 ELSE w * h END AS DOUBLE) AS area_units
FROM pair WHERE NOT tri OR d >= 0
"""


def _lon(c):
    return F.format_string("%s", (F.lit(-60.0) + F.col(c) / F.lit(64.0)).cast("string"))


def _lat(c):
    return F.format_string("%s", (F.lit(-20.0) + F.col(c) / F.lit(64.0)).cast("string"))


def _pt(x, y):
    return F.concat(_lon(x), F.lit(" "), _lat(y))


def _rect(df):
    ring = F.concat_ws(",", _pt("x0", "y0"), _pt("x1", "y0"), _pt("x1", "y1"), _pt("x0", "y1"),
                       _pt("x0", "y0"))
    return F.concat(F.lit("POLYGON(("), ring, F.lit("))"))


def _tri():
    ring = F.concat_ws(",", _pt("x0", "y0"), _pt("x1", "y0"), _pt("x0", "y1"), _pt("x0", "y0"))
    return F.concat(F.lit("POLYGON(("), ring, F.lit("))"))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_fixture_overlay_matches_closed_form(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    spark.read.parquet(f"{root}/orders.parquet").createOrReplaceTempView("orders")
    spark.read.parquet(f"{root}/nation.parquet").createOrReplaceTempView("nation")
    src = spark.sql(PREFIX + "SELECT * FROM src")
    zone = spark.sql(PREFIX + "SELECT * FROM zone")
    polys = S.with_repaired(src.select("uid", G.from_text(_rect(src)).alias("geom")))
    shapes = SP.repaired_zones(zone.select(
        "gid", F.lit(None).cast("string").alias("name"),
        G.from_text(F.when(F.col("tri"), _tri()).otherwise(_rect(zone))).alias("geom")))
    got = A.intersections(polys, shapes).select(
        "uid", "gid", F.round(F.col("area") * 4096, 6).alias("a")).collect()
    got = sorted((r.uid, r.gid, r.a) for r in got)

    con = duckdb.connect()
    con.execute(f"CREATE VIEW orders AS SELECT * FROM read_parquet('{root}/orders.parquet')")
    con.execute(f"CREATE VIEW nation AS SELECT * FROM read_parquet('{root}/nation.parquet')")
    sql = (PREFIX + CLIPPED).replace("AS STRING)", "AS VARCHAR)")
    expected = sorted((u, g, round(a, 6)) for u, g, _, a in con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
