"""Spatial joins as equi-joins on grid cells.

Spark has no spatial index, and a bare range join on box bounds plans as a nested loop. Each box
is therefore given every grid cell it overlaps, the two sides are equi-joined on the cell, and
the box test runs on the matches. A pair whose boxes overlap in several cells is kept only in
the cell holding the lower-left corner of the boxes' intersection, so every pair comes out once
without a ``distinct`` (partition-based spatial merge join, with reference-point duplicate
avoidance).

Zone layers are fixed-size, so their cell table (no geometry) and their geometry table are
broadcast when a measured size check passes; otherwise the join shuffles on the cell and AQE
splits skewed cells. Geometry is attached only to candidate pairs, keyed by zone id, so a zone's
vertices are never copied once per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy import session
from canopy.functions import geometry as G

#: Default grid cell edge in degrees for polygon-to-zone joins.
ZONE_CELL_SIZE = 1.0
#: Default cell edge in degrees for joins between clearing polygons.
POLYGON_CELL_SIZE = 0.25
#: Largest measured size of a side that is broadcast.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
BROADCAST_SETTING = "canopy.broadcast.maxBytes"

BOX = ("xmin", "ymin", "xmax", "ymax")
ZBOX = ("zxmin", "zymin", "zxmax", "zymax")


def estimated_bytes(df: DataFrame) -> int:
    """Measured size of a (small) DataFrame: bytes of variable-width values plus 8 per other
    column, summed over rows. Runs one aggregate job over that side only."""
    sizes = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.BinaryType, T.StringType)):
            sizes.append(F.coalesce(F.length(F.col(f.name)), F.lit(0)) + F.lit(8))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    value = df.select(F.sum(total.cast("long"))).first()[0]
    return int(value or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Broadcast hint when the measured size is within the limit; otherwise the plain frame, so
    the join shuffles instead."""
    limit = max_bytes
    if limit is None:
        limit = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_MAX_BYTES)))
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def with_box(df: DataFrame, geom: str = "geom", names=BOX) -> DataFrame:
    """Add the bounding box of a WKB column (null for null or empty shapes)."""
    i = G.measure(F.col(geom))
    out = df.withColumn("_box", i)
    for name, field in zip(names, BOX):
        out = out.withColumn(name, F.col("_box").getField(field))
    return out.drop("_box")


#: Cells that a box may span along a side. A wider one goes to cells ``SPAN`` times as wide, so that a
#: shape stored in metres by mistake makes a bounded number of rows.
SPAN = 16
#: Widest cells are ``SPAN`` to this power times the cell size.
TOP_LEVEL = 8


def _cells(df: DataFrame, names, cell_size: float) -> DataFrame:
    s = F.lit(float(cell_size))
    x0, y0, x1, y1 = (F.col(n) for n in names)
    return (df.where(x0.isNotNull())
            .withColumn("_cx", F.explode(F.sequence(F.floor(x0 / s), F.floor(x1 / s))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(y0 / s), F.floor(y1 / s)))))


def _level(names, cell_size: float) -> F.Column:
    """Level of the cells a box goes to: 0 unless it is very wide."""
    x0, y0, x1, y1 = (F.col(n) for n in names)
    widths = F.greatest(x1 - x0, y1 - y0) / (float(cell_size) * SPAN)
    return F.when(widths > 1, F.least(F.ceil(F.log(widths) / F.log(F.lit(float(SPAN)))), F.lit(TOP_LEVEL))).otherwise(0).cast("int")


def _met(own: F.Column, level: F.Column, mixed: F.Column, lifted: int, partner: int) -> F.Column:
    """Join keys that let a box meet others at a level: boxes that belong there meet all, while two
    that are there only for the sake of others do not meet."""
    at_home = F.when(mixed, F.array(F.lit(0), F.lit(partner))).otherwise(F.array(F.lit(0)))
    return F.explode(F.when(own == level, at_home).otherwise(F.array(F.lit(lifted))))


def _level_cells(df: DataFrame, names, cell_size: float, levels: F.Column, lifted: int, partner: int) -> DataFrame:
    """A row for each cell under a box, at its own level and those of ``levels`` above it."""
    own = _level(names, cell_size)
    x0, y0, x1, y1 = (F.col(n) for n in names)
    rows = (df.where(x0.isNotNull()).withColumn("_own", own)
            .withColumn("_lvl", F.explode(F.concat(F.array("_own"), F.filter(levels, lambda v: v > F.col("_own"))))))
    s = F.lit(float(cell_size)) * F.pow(F.lit(float(SPAN)), F.col("_lvl"))
    return (rows.withColumn("_met", _met(F.col("_own"), F.col("_lvl"), F.col("_lvl") > 0, lifted, partner))
            .withColumn("_cx", F.explode(F.sequence(F.floor(x0 / s), F.floor(x1 / s))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(y0 / s), F.floor(y1 / s)))).drop("_own"))


def box_pairs(left: DataFrame, right: DataFrame, cell_size: float, on=(),
              broadcast_right: bool | None = None) -> DataFrame:
    """Pairs whose closed boxes intersect (touching included), each exactly once.

    ``left`` carries ``xmin..ymax``; ``right`` carries ``zxmin..zymax``. ``on`` names extra
    equality keys present on both sides. ``broadcast_right``: True/False forces the choice,
    None measures the right side. Boxes wider than ``SPAN`` cells go to a grid of wider cells; a
    pair of different widths meets on the wider one's grid."""
    wide = right.agg(F.array_sort(F.collect_set(_level(ZBOX, cell_size)))).first()[0]
    lc = _level_cells(left, BOX, cell_size, F.array(*map(F.lit, wide)).cast("array<int>"), 1, 2)
    rc = _level_cells(right, ZBOX, cell_size, F.sequence(F.lit(0), F.lit(TOP_LEVEL)), 2, 1)
    if broadcast_right is None:
        rc = broadcast_if_small(rc)
    elif broadcast_right:
        rc = F.broadcast(rc)
    joined = lc.join(rc, [*on, "_lvl", "_met", "_cx", "_cy"])
    s = F.lit(float(cell_size)) * F.pow(F.lit(float(SPAN)), F.col("_lvl"))
    return joined.where(_share_point() & _home(s)).drop("_lvl", "_met", "_cx", "_cy")


def _share_point() -> F.Column:
    return ((F.col("xmin") <= F.col("zxmax")) & (F.col("zxmin") <= F.col("xmax"))
            & (F.col("ymin") <= F.col("zymax")) & (F.col("zymin") <= F.col("ymax")))


def _home(size: F.Column) -> F.Column:
    """Whether the cell holds the lower-left corner of what two boxes share."""
    return ((F.floor(F.greatest(F.col("xmin"), F.col("zxmin")) / size) == F.col("_cx"))
            & (F.floor(F.greatest(F.col("ymin"), F.col("zymin")) / size) == F.col("_cy")))


def repaired_zones(zone: DataFrame) -> DataFrame:
    """gid, name, zgeom (repaired), zxmin..zymax, zarea for zones with a non-empty shape."""
    z = zone.where(F.col("geom").isNotNull()).select(
        "gid", "name", G.repair(F.col("geom")).alias("zgeom"))
    z = z.withColumn("_i", G.measure(F.col("zgeom")))
    out = (z.where(F.col("zgeom").isNotNull() & ~F.col("_i.empty"))
           .select("gid", "name", "zgeom",
                   F.col("_i.xmin").alias("zxmin"), F.col("_i.ymin").alias("zymin"),
                   F.col("_i.xmax").alias("zxmax"), F.col("_i.ymax").alias("zymax"),
                   F.col("_i.area").alias("zarea")))
    # Zone layers are fixed-size; repair them once per job, not once per use.
    return session.cut_lineage(out)


def zone_candidates(polys: DataFrame, zones: DataFrame, cell_size: float = ZONE_CELL_SIZE,
                    on=()) -> DataFrame:
    """Polygon-zone pairs with intersecting boxes, zone geometry attached as ``zgeom``.

    ``polys`` carries ``geom`` and ``xmin..ymax``; ``zones`` carries ``gid``, ``zgeom``,
    ``zxmin..zymax`` and the ``on`` keys."""
    boxes = zones.select(*on, "gid", *ZBOX)
    pairs = box_pairs(polys, boxes, cell_size, on)
    shapes = zones.select("gid", "zgeom").dropDuplicates(["gid"])
    return pairs.join(broadcast_if_small(shapes), "gid")


def relate_pairs(cands: DataFrame) -> DataFrame:
    """Candidates whose shapes share a point, with ``covered`` and intersection ``area``."""
    return cands.select("*", F.inline(G.relate(F.col("geom"), F.col("zgeom"))))


def overlay_pairs(cands: DataFrame) -> DataFrame:
    """Candidates whose shapes share a point, with ``covered``, the part inside the zone as
    MultiPolygon ``ogeom`` and its ``area``."""
    src = cands.withColumnRenamed("geom", "_src")
    out = src.select("*", F.inline(G.overlay(F.col("_src"), F.col("zgeom"))))
    return out.withColumnRenamed("geom", "ogeom").withColumnRenamed("_src", "geom")


#: Target polygons per cell of the adaptive grid used for polygon-to-polygon joins.
CELL_TARGET = 64
#: Deepest refinement of a coarse cell (each level halves the cell edge).
MAX_LEVEL = 10
#: Refined cells that a box may span along a side; a wider one stays on coarser cells.
FINE_SPAN = 4


def crowded_cells(df: DataFrame, names, cell_size: float, on=(), target: int = CELL_TARGET,
                  deepest: int = MAX_LEVEL, weight: F.Column | None = None) -> DataFrame:
    """Coarse cells (_gx, _gy, for each value of ``on``) with more than ``target`` boxes and the level,
    ``_lvl``, to refine them to: a cell with n boxes is cut into 4^k with 4^k >= n / target, but not
    finer than its boxes are wide on average, as each of them would then lie in very many cells.
    ``_used`` lists the levels that its boxes go to. With ``weight`` a box counts as that many, shared out
    over the cells under it."""
    x0, y0, x1, y1 = (F.col(n) for n in names)
    fits = F.floor(F.log2(F.lit(cell_size * FINE_SPAN) / F.greatest(x1 - x0, y1 - y0)))
    fits = F.greatest(F.lit(0), F.least(F.coalesce(fits, F.lit(deepest)), F.lit(deepest))).cast("int")
    side = F.least(F.greatest(x1 - x0, y1 - y0), F.lit(float(cell_size)))
    under = F.greatest(F.lit(1.0), (x1 - x0) * (y1 - y0) / F.lit(float(cell_size) ** 2))
    share = F.lit(1.0) if weight is None else weight / under
    counts = (_cells(df.select(*on, *names, fits.alias("_fits"), side.alias("_side"), share.alias("_share")), names, cell_size)
              .groupBy(*on, F.col("_cx").alias("_gx"), F.col("_cy").alias("_gy"))
              .agg(F.sum("_share").alias("_n"), F.collect_set("_fits").alias("_all"), F.avg("_side").alias("_side")))
    useful = F.coalesce(F.floor(F.log2(F.lit(float(cell_size)) / F.col("_side"))), F.lit(deepest))
    level = F.least(F.lit(deepest), useful, F.greatest(F.lit(0), F.ceil(
        F.log(F.col("_n") / F.lit(float(target))) / F.log(F.lit(4.0))))).cast("int")
    found = (counts.where(F.col("_n") > target).withColumn("_lvl", level)
             .select(*on, "_gx", "_gy", "_lvl",
                     F.array_distinct(F.transform("_all", lambda f: F.least(f, F.col("_lvl")))).alias("_used")))
    return broadcast_if_small(session.cut_lineage(found))


def fine_cells(df: DataFrame, names, cell_size: float, crowded: DataFrame, on=(), meet: tuple[int, int] | None = None
               ) -> DataFrame:
    """A row for each refined cell under a box: level ``_lvl`` and place ``_cx``, ``_cy``.

    With ``meet`` (the keys of this side and of its partner) a wide box stays on coarser cells, and
    the others go there as well where there is one."""
    s = F.lit(float(cell_size))
    x0, y0, x1, y1 = (F.col(n) for n in names)
    coarse = (df.where(x0.isNotNull())
              .withColumn("_gx", F.explode(F.sequence(F.floor(x0 / s), F.floor(x1 / s))))
              .withColumn("_gy", F.explode(F.sequence(F.floor(y0 / s), F.floor(y1 / s)))))
    rows = (coarse.join(crowded, [*on, "_gx", "_gy"], "left").withColumn("_lvl", F.coalesce(F.col("_lvl"), F.lit(0)))
            .withColumn("_used", F.coalesce("_used", F.array(F.lit(0)))))
    if meet:
        fits = F.floor(F.log2(s * FINE_SPAN / F.greatest(x1 - x0, y1 - y0))).cast("int")
        own = F.greatest(F.lit(0), F.least(F.coalesce(fits, F.col("_lvl")), F.col("_lvl")))
        rows = (rows.withColumn("_own", own).withColumn("_lvl", F.explode(F.filter("_used", lambda u: u <= F.col("_own"))))
                .withColumn("_met", _met(F.col("_own"), F.col("_lvl"), F.col("_lvl") < F.array_max("_used"), *meet)).drop("_own"))
    fine = s / F.pow(F.lit(2.0), F.col("_lvl"))
    span = F.pow(F.lit(2), F.col("_lvl")).cast("long")
    lo_x = F.greatest(F.floor(x0 / fine), F.col("_gx") * span)
    hi_x = F.least(F.floor(x1 / fine), (F.col("_gx") + 1) * span - 1)
    lo_y = F.greatest(F.floor(y0 / fine), F.col("_gy") * span)
    hi_y = F.least(F.floor(y1 / fine), (F.col("_gy") + 1) * span - 1)
    return (rows.withColumn("_cx", F.explode(F.sequence(lo_x, hi_x)))
            .withColumn("_cy", F.explode(F.sequence(lo_y, hi_y))).drop("_gx", "_gy", "_used"))


def self_pairs(polys: DataFrame, cell_size: float = POLYGON_CELL_SIZE, on=(),
               target: int = CELL_TARGET) -> DataFrame:
    """Pairs of different rows (uid < b_uid) of one polygon table with intersecting boxes.

    Both sides are large, so nothing is broadcast. To keep a dense spot from producing all
    pairs of a crowded cell in one task, coarse cells are refined where they are crowded
    (``crowded_cells``). A pair is kept in the cell holding the lower-left corner of its box
    intersection, which both boxes cover, so it is emitted exactly once.

    Right-side columns are renamed with a ``b_`` prefix; the pair keeps ``uid``/``b_uid``."""
    s = float(cell_size)
    crowded = crowded_cells(polys, BOX, s, target=target)
    keep = [c for c in polys.columns if c not in BOX]
    right = polys.select(*on, *[F.col(c).alias(f"b_{c}") for c in keep if c not in on],
                         *[F.col(a).alias(b) for a, b in zip(BOX, ZBOX)])
    joined = fine_cells(polys, BOX, s, crowded, meet=(1, 2)).join(
        fine_cells(right, ZBOX, s, crowded, meet=(2, 1)), [*on, "_lvl", "_met", "_cx", "_cy"])
    fine = F.lit(s) / F.pow(F.lit(2.0), F.col("_lvl"))
    return (joined.where(_share_point() & _home(fine) & (F.col("uid") < F.col("b_uid")))
            .drop("_lvl", "_met", "_cx", "_cy"))


#: Polygons of a cell beyond which it is refined before polygons are gathered.
GATHER_TARGET = 1024
#: Polygons of a cell that are gathered at once; more are dealt to blocks, and each two blocks meet.
GATHER_BLOCK = 4096


def gathered(polys: DataFrame, cell_size: float = POLYGON_CELL_SIZE, on=(), block: int = GATHER_BLOCK) -> DataFrame:
    """Polygons (uid, year, geom and box) gathered by grid cell as ``members``, with their ``place``.

    A shape travels once for each cell under its box and not with every pair it is part of, which
    are many more where polygons lie close. Cells are refined where they are crowded. Polygons that
    share one spot cannot be parted that way: they are dealt to blocks by uid, and every two blocks
    are gathered, so that no task holds them all."""
    crowded = crowded_cells(polys, BOX, cell_size, on, GATHER_TARGET)
    cell = [*on, "_lvl", "_cx", "_cy"]
    full = (fine_cells(polys.select(*on, *BOX), BOX, cell_size, crowded, on).groupBy(*cell).count()
            .where(F.col("count") > block).select(*cell, F.ceil(F.col("count") / block).cast("int").alias("_blocks")))
    rows = (fine_cells(polys, BOX, cell_size, crowded, on).join(broadcast_if_small(session.cut_lineage(full)), cell, "left")
            .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("_block", F.pmod(F.xxhash64("uid"), "_blocks").cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    member = F.struct("uid", "year", F.col("_block").alias("block"), *BOX, "geom")
    pair = [F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")]
    groups = rows.groupBy(*cell, *pair).agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    size = F.lit(float(cell_size)) / F.pow(F.lit(2.0), F.col("_lvl"))
    return groups.select(*on, "members", F.struct(size.alias("size"), "_cx", "_cy", "_low", "_high").alias("place"))
