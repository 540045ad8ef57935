"""Property tests on generated shapes: subdivision keeps area and the vertex cap; the grid join
returns the same pairs for any cell size."""
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.operators import spatial as SP
from canopy.plans.ingest import subdivide


def _star(n, radii, cx=0.0, cy=0.0):
    pts = []
    for i in range(n):
        a = 2 * math.pi * i / n
        r = radii[i % len(radii)]
        pts.append(f"{cx + r * math.cos(a):.6f} {cy + r * math.sin(a):.6f}")
    pts.append(pts[0])
    return f"POLYGON(({','.join(pts)}))"


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(min_value=8, max_value=400),
       radii=st.lists(st.floats(min_value=0.2, max_value=3.0), min_size=1, max_size=9),
       cap=st.integers(min_value=5, max_value=64))
def test_subdivide_keeps_area_and_cap(spark, n, radii, cap):
    df = spark.createDataFrame([(_star(n, radii),)], "wkt string").select(
        F.lit("b").alias("biome"), F.lit(2020).alias("year"), F.lit(1).cast("long").alias("gid"),
        G.repair(G.from_text("wkt")).alias("geom"))
    whole = df.select(G.area("geom").alias("a")).first().a
    pieces = subdivide(df, cap).collect()
    assert pieces and max(p.vertices for p in pieces) <= cap
    assert abs(sum(p.area for p in pieces) - whole) <= 1e-9 * max(whole, 1e-12)


boxes = st.lists(st.tuples(st.floats(-5, 5), st.floats(-5, 5), st.floats(0, 2), st.floats(0, 2)),
                 min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=boxes, right=boxes, cell=st.sampled_from([0.1, 0.5, 1.0, 3.0]))
def test_grid_join_independent_of_cell_size(spark, left, right, cell):
    lrows = [(i, x, y, x + w, y + h) for i, (x, y, w, h) in enumerate(left)]
    rrows = [(j, x, y, x + w, y + h) for j, (x, y, w, h) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "uid long, xmin double, ymin double, xmax double, ymax double")
    rdf = spark.createDataFrame(rrows, "gid long, zxmin double, zymin double, zxmax double, zymax double")
    got = sorted((r.uid, r.gid) for r in SP.box_pairs(ldf, rdf, cell).select("uid", "gid").collect())
    expected = sorted((a[0], b[0]) for a in lrows for b in rrows
                      if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4])
    assert got == expected
