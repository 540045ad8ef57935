"""Shapes on a grid of small squares, whose areas can be counted."""
from __future__ import annotations

import random

from pyspark.sql import functions as F

from canopy.functions import geometry as G

#: Edge of a square; a power of two, so sums of coordinates are exact.
UNIT = 0.0625


def wkt(*boxes, hole=None) -> str:
    """A MultiPolygon of boxes (x0, y0, x1, y1 in squares); ``hole`` is cut out of a single one."""
    def ring(b):
        x0, y0, x1, y1 = (v * UNIT for v in b)
        return f"({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0})"
    return f"MULTIPOLYGON({','.join(f'({ring(b)}{',' + ring(hole) if hole else ''})' for b in boxes)})"


def squares(*boxes, hole=None) -> set:
    held = {(x, y) for x0, y0, x1, y1 in boxes for x in range(x0, x1) for y in range(y0, y1)}
    return held - squares(hole) if hole else held


def random_box(rng: random.Random, extent: int, most: int) -> tuple[int, int, int, int]:
    x, y = rng.randrange(-extent, extent), rng.randrange(-extent, extent)
    return x, y, x + rng.randint(1, most), y + rng.randint(1, most)


def polygons(spark, rows, prefix=""):
    """``rows``: (id, biome, year, wkt) as current clearing polygons, or as zones with prefix z."""
    df = spark.createDataFrame(rows, "id long, biome string, year int, wkt string").withColumn("shape", G.from_text(F.col("wkt")))
    i = G.describe(F.col("shape"))
    box = [F.col(f"i.{c}").alias(f"{prefix}{c}") for c in ("xmin", "ymin", "xmax", "ymax")]
    df = df.withColumn("i", i)
    if prefix:
        return df.select(F.col("id").alias("gid"), F.col("shape").alias("zgeom"), *box)
    return df.select(F.col("id").alias("uid"), "biome", "year", F.col("shape").alias("geom"), *box, F.col("i.area").alias("geom_area"))
