"""Area analytics of clearing polygons against zone layers.

All of them start from the current clearing polygons (latest revision, class 'dYYYY', repaired)
and the grid join of ``canopy.operators.spatial``. Per-pair geometry runs once per polygon and
zone; layer membership is fanned out afterwards with a broadcast of the (fixed-size) layer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import geometry as G
from canopy.operators import spatial as SP
from canopy.operators.source import SRID, mapping_year


def layer_shapes(zone: DataFrame, zone_layer: DataFrame, layer: int | None = None) -> DataFrame:
    """Repaired zone shapes, one row per gid, restricted to the zones of a layer (or of any
    layer when None)."""
    members = zone_layer.select(F.col("gid_loinames").alias("gid"))
    if layer is not None:
        members = zone_layer.where(F.col("id_loi") == int(layer)).select(
            F.col("gid_loinames").alias("gid"))
    return SP.repaired_zones(zone).join(F.broadcast(members.distinct()), "gid", "left_semi")


def layer_map(zone_layer: DataFrame, layer: int | None = None) -> DataFrame:
    """(id_loi, gid) pairs of the layer table."""
    m = zone_layer.select("id_loi", F.col("gid_loinames").alias("gid")).distinct()
    return m if layer is None else m.where(F.col("id_loi") == int(layer))


def intersections(polys: DataFrame, shapes: DataFrame,
                  cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Polygon-zone pairs sharing at least one point, with covered and intersection area."""
    return SP.relate_pairs(SP.zone_candidates(polys, shapes, cell_size)).drop("zgeom")


def zone_year_area(polys: DataFrame, zone: DataFrame, zone_layer: DataFrame,
                   cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Cleared area and polygon count per biome, layer, zone and mapping year."""
    pairs = intersections(polys.select("uid", "biome", "year", "geom", *SP.BOX),
                          layer_shapes(zone, zone_layer), cell_size)
    positive = pairs.where(F.col("area") > 0).select("uid", "biome", "year", "gid", "area")
    return (positive.join(F.broadcast(layer_map(zone_layer)), "gid")
            .groupBy("biome", "id_loi", "gid", "year")
            .agg(F.sum("area").alias("area"), F.count(F.lit(1)).alias("polygons")))


def zone_area_km2(polys: DataFrame, zone: DataFrame, zone_layer: DataFrame,
                  cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Cleared area on the GRS80 ellipsoid (km²) and the delivered area per zone and year."""
    cands = SP.zone_candidates(
        polys.select("uid", "biome", "year", "area_km", "geom", *SP.BOX),
        layer_shapes(zone, zone_layer), cell_size)
    over = SP.overlay_pairs(cands).where(F.col("area") > 0)
    per_pair = over.select("uid", "biome", "year", "gid", "area_km",
                           G.ellipsoid_area_km2(F.col("ogeom")).alias("km2"))
    return (per_pair.join(F.broadcast(layer_map(zone_layer)), "gid")
            .groupBy("biome", "id_loi", "gid", "year")
            .agg(F.sum("km2").alias("area_km2"),
                 F.sum(F.coalesce(F.col("area_km"), F.lit(0.0))).alias("reported_km2")))


def zone_share_of_area(zya: DataFrame, zone: DataFrame) -> DataFrame:
    shapes = SP.repaired_zones(zone).select("gid", F.col("zarea").alias("zone_area"))
    return (zya.join(F.broadcast(shapes), "gid", "left")
            .withColumn("share", F.when(F.col("zone_area") > 0,
                                        F.col("area") / F.col("zone_area")))
            .select("biome", "id_loi", "gid", "year", "area", "zone_area", "share"))


def cumulative_loss(zya: DataFrame, last_years: DataFrame) -> DataFrame:
    """Running total per zone from its first year with clearing to the biome's latest year,
    gap years filled with 0. ``last_years``: (biome, last_year)."""
    first = zya.groupBy("biome", "id_loi", "gid").agg(F.min("year").alias("first_year"))
    spans = (first.join(F.broadcast(last_years), "biome")
             .select("biome", "id_loi", "gid",
                     F.explode(F.sequence("first_year", "last_year")).alias("year")))
    filled = (spans.join(zya.select("biome", "id_loi", "gid", "year", "area"),
                         ["biome", "id_loi", "gid", "year"], "left")
              .withColumn("area", F.coalesce(F.col("area"), F.lit(0.0))))
    w = (Window.partitionBy("biome", "id_loi", "gid").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("cumulative", F.sum("area").over(w)).select(
        "biome", "id_loi", "gid", "year", "area", "cumulative")


def year_over_year(zya: DataFrame) -> DataFrame:
    cur = zya.select("biome", "id_loi", "gid", "year", "area")
    nxt = zya.select("biome", "id_loi", "gid", (F.col("year") + 1).alias("year"),
                     F.col("area").alias("prev_area"))
    j = cur.join(nxt, ["biome", "id_loi", "gid", "year"], "full")
    area = F.coalesce(F.col("area"), F.lit(0.0))
    prev = F.coalesce(F.col("prev_area"), F.lit(0.0))
    return j.select("biome", "id_loi", "gid", "year", area.alias("area"),
                    prev.alias("prev_area"), (area - prev).alias("change"),
                    F.when(prev != 0, (area - prev) / prev).alias("pct_change"))


def top_zones(zya: DataFrame, k: int = 10) -> DataFrame:
    per_layer = zya.groupBy("id_loi", "gid", "year").agg(F.sum("area").alias("area")).where(
        F.col("area") > 0)
    w = Window.partitionBy("id_loi", "year").orderBy(F.col("area").desc(), F.col("gid").asc())
    return (per_layer.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("id_loi", "year", F.col("rank").cast("int"), "gid", "area"))


def zone_year_pivot(zya: DataFrame, zone: DataFrame, zone_layer: DataFrame, layer: int,
                    years=(2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    zones = (zone.where(F.col("geom").isNotNull())
             .join(F.broadcast(layer_map(zone_layer, layer).select("gid")), "gid", "left_semi")
             .select("gid", F.regexp_replace("name", r"^\s+|\s+$", "").alias("name")))
    per_year = (zya.where(F.col("id_loi") == int(layer))
                .where(F.col("year").isin(list(years)))
                .groupBy("gid").pivot("year", list(years)).agg(F.sum("area")))
    out = zones.join(per_year, "gid", "left")
    cols = []
    for y in years:
        cols.append(F.coalesce(F.col(str(y)), F.lit(0.0)).alias(f"a{y}"))
    out = out.select("gid", "name", *cols)
    total = sum((F.col(f"a{y}") for y in years), F.lit(0.0))
    return out.withColumn("total", total)


def loss_forecast(zya: DataFrame, first: int = 2015, last: int = 2024,
                  target: int = 2025) -> DataFrame:
    """Least-squares trend over the training years (missing years count 0) per zone with
    clearing in at least three of them, and its forecast for the target year."""
    n = last - first + 1
    train = zya.where((F.col("year") >= first) & (F.col("year") <= last))
    stats = train.groupBy("biome", "id_loi", "gid").agg(
        F.count(F.when(F.col("area") > 0, 1)).alias("k"),
        F.count("area").alias("m"), F.avg("area").alias("mean"), F.var_pop("area").alias("var"),
        F.min("area").alias("low"), F.max("area").alias("high"),
        F.sum("area").alias("sy"),
        F.sum(F.col("area") * (F.col("year") - F.lit((first + last) / 2))).alias("sxy"),
    ).where(F.col("k") >= 3)
    xs = list(range(first, last + 1))
    middle = sum(xs) / n
    sxx = sum((x - middle) ** 2 for x in xs)
    slope = F.col("sxy") / F.lit(sxx)
    mean = F.col("sy") / n
    # Squared deviations of the years with clearing and of the others, all terms positive, so
    # values that differ by little still have a sum above zero.
    sst = (F.col("m") * (F.col("var") + F.pow(F.col("mean") - mean, 2))
           + (n - F.col("m")) * mean * mean)
    equal = (F.col("m") == n) & (F.col("low") == F.col("high"))
    return stats.select(
        "biome", "id_loi", "gid", slope.alias("slope"),
        F.greatest(mean + slope * F.lit(target - middle), F.lit(0.0)).alias("forecast"),
        F.when(~equal, F.try_divide(slope * F.col("sxy"), sst)).alias("r2"))


def majority_zone(polys: DataFrame, shapes: DataFrame,
                  cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    pairs = intersections(polys.select("uid", "geom", *SP.BOX), shapes, cell_size)
    positive = pairs.where(F.col("area") > 0)
    best = positive.groupBy("uid").agg(
        F.max_by("gid", F.struct(F.col("area"), -F.col("gid"))).alias("gid"),
        F.max("area").alias("best_area"),
        F.count(F.lit(1)).alias("zones"))
    return (polys.select("uid", "geom_area").join(best, "uid", "left")
            .select("uid", "gid",
                    F.when(F.col("gid").isNull(), F.lit(0.0))
                    .otherwise(F.col("best_area") / F.col("geom_area")).alias("share"),
                    F.coalesce(F.col("zones"), F.lit(0)).cast("long").alias("zones")))


def uncovered_area(polys: DataFrame, shapes: DataFrame,
                   cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Area of each polygon outside the union of a layer's zones (overlaps counted once)."""
    over = SP.overlay_pairs(SP.zone_candidates(polys.select("uid", "geom", *SP.BOX), shapes,
                                               cell_size)).where(F.col("area") > 0)
    covered = over.groupBy("uid").agg(G.union_agg(F.col("ogeom")).alias("u")).select(
        "uid", G.area(F.col("u")).alias("covered_area"))
    return (polys.select("uid", F.col("geom_area").alias("area")).join(covered, "uid", "left")
            .withColumn("covered_area", F.coalesce(F.col("covered_area"), F.lit(0.0)))
            .withColumn("uncovered_area", F.col("area") - F.col("covered_area")))


def tiling_check(polys: DataFrame, shapes: DataFrame,
                 cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    pairs = intersections(polys.select("uid", "geom", *SP.BOX), shapes, cell_size)
    clipped = pairs.groupBy("uid").agg(F.sum("area").alias("clipped_area"))
    return (polys.select("uid", F.col("geom_area").alias("area")).join(clipped, "uid", "left")
            .withColumn("clipped_area", F.coalesce(F.col("clipped_area"), F.lit(0.0)))
            .withColumn("ok", F.abs(F.col("area") - F.col("clipped_area"))
                        <= F.lit(1e-9) * F.col("area")))


#: Cells in which the parts of a zone are united first, and how many of them, along a side, next.
UNION_CELL, UNION_STEP = 0.25, 8
#: Bytes of a part that is united only with the whole zone.
UNION_LARGE = 16 * 1024


def dissolve(polys: DataFrame, shapes: DataFrame,
             cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Union per zone and year of the polygons' parts inside the zone."""
    over = SP.overlay_pairs(SP.zone_candidates(polys.select("uid", "year", "geom", *SP.BOX),
                                               shapes, cell_size)).where(F.col("area") > 0)
    parts = united(over.select("gid", "year", F.col("ogeom").alias("part"), "xmin", "ymin"))
    return parts.select("gid", "year", F.col("part").alias("geom"), G.area(F.col("part")).alias("area"),
                        F.col("n").alias("polygons"))


def united(parts: DataFrame) -> DataFrame:
    """Union of the parts of each zone and year, and their number. Neighbours are united first: parts of
    one cell, then the cells of a block, then the blocks of the zone. Parts with very many points wait for
    the last step, as every union that they are in compares all their edges anew."""
    alone = F.when(F.length("part") > UNION_LARGE, F.xxhash64("part"))
    parts = parts.select("gid", "year", "part", F.lit(1).cast("long").alias("n"), alone.alias("alone"),
                         F.floor(F.col("xmin") / UNION_CELL).alias("cx"), F.floor(F.col("ymin") / UNION_CELL).alias("cy"))
    for cell in (["alone", "cx", "cy"], ["alone", *[F.floor(F.col(c) / UNION_STEP).alias(c) for c in ("cx", "cy")]], []):
        parts = parts.groupBy("gid", "year", *cell).agg(G.union_agg(F.col("part")).alias("part"), F.sum("n").alias("n"))
    return parts


def cross_layer_area(polys: DataFrame, zone: DataFrame, zone_layer: DataFrame, layer_a: int, layer_b: int,
                     cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Cleared area and polygons per biome, year and pair of zones of two layers that share area.

    What two zones share is cut once; polygons then meet these shapes as they meet zones."""
    a = layer_shapes(zone, zone_layer, layer_a).select(
        F.col("gid").alias("gid_a"), F.col("zgeom").alias("geom"), *[F.col(z).alias(b) for z, b in zip(SP.ZBOX, SP.BOX)])
    shared = (SP.overlay_pairs(SP.zone_candidates(a, layer_shapes(zone, zone_layer, layer_b), cell_size)).where("area > 0")
              .select(F.struct("gid_a", F.col("gid").alias("gid_b")).alias("gid"), F.col("ogeom").alias("zgeom")))
    shared = session.cut_lineage(SP.with_box(shared, "zgeom", SP.ZBOX))
    pairs = intersections(polys.select("biome", "year", "geom", *SP.BOX), shared, cell_size).where("area > 0")
    return pairs.groupBy("biome", "year", "gid.gid_a", "gid.gid_b").agg(
        F.sum("area").alias("area"), F.count(F.lit(1)).alias("polygons"))


def loss_around_zones(polys: DataFrame, shapes: DataFrame, distance: float,
                      cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """Polygons that lie within ``distance`` of a zone but share no area with it, per biome, zone and
    year, and their whole area. A polygon in a hole of the zone lies outside it."""
    d = F.lit(float(distance))
    grown = shapes.withColumns({"zxmin": F.col("zxmin") - d, "zymin": F.col("zymin") - d,
                                "zxmax": F.col("zxmax") + d, "zymax": F.col("zymax") + d})
    cands = SP.zone_candidates(polys.select("biome", "year", "geom", "geom_area", *SP.BOX), grown, cell_size)
    near = cands.where(F.size(G.distance_outside(F.col("geom"), F.col("zgeom"), distance)) > 0)
    return near.groupBy("biome", "gid", "year").agg(
        F.count(F.lit(1)).alias("polygons"), F.sum("geom_area").alias("area"))


#: Bytes of one biome's shapes in a cell beyond which it is refined before land is united, and how far.
LAND_TARGET, LAND_LEVELS = 16_384, 5


def clearing_increment(polys: DataFrame, cell_size: float = SP.POLYGON_CELL_SIZE) -> DataFrame:
    """Land cleared per biome and year for the first time (``new_area``) or again (``repeat_area``), and
    all land cleared up to that year. Overlapping polygons cover land once.

    Polygons are cut along grid cells, finer where many meet. Each cell unites its land by year and adds
    it to the land of the years before: what that grows by is new. The areas of the cells add up."""
    polys = session.cut_lineage(polys.select("biome", "year", "geom", *SP.BOX))
    crowded = SP.crowded_cells(polys, SP.BOX, cell_size, ["biome"], LAND_TARGET, LAND_LEVELS, F.length("geom"))
    cells = SP.fine_cells(polys, SP.BOX, cell_size, crowded, ["biome"])
    fine = F.lit(float(cell_size)) / F.pow(F.lit(2.0), F.col("_lvl"))
    corners = [F.col("_cx") * fine, F.col("_cy") * fine, (F.col("_cx") + 1) * fine, (F.col("_cy") + 1) * fine]
    cell = ["biome", "_lvl", "_cx", "_cy"]
    land = (cells.select(*cell, "year", G.clip_to_box(F.col("geom"), *corners).alias("part"))
            .groupBy(*cell, "year").agg(G.union_agg(F.col("part")).alias("land")))
    by_year = Window.partitionBy(*cell).orderBy("year")
    all_land = G.union_agg(F.col("land")).over(by_year.rowsBetween(Window.unboundedPreceding, 0))
    sizes = land.select(*cell, "year", G.area(F.col("land")).alias("area"), all_land.alias("all")).withColumn("all", G.area(F.col("all")))
    grown = F.col("all") - F.coalesce(F.lag("all").over(by_year), F.lit(0.0))
    per_year = (sizes.select("biome", "year", "area", F.least("area", F.greatest(grown, F.lit(0.0))).alias("new"))
                .groupBy("biome", "year").agg(F.sum("new").alias("new_area"), F.sum(F.col("area") - F.col("new")).alias("repeat_area")))
    so_far = Window.partitionBy("biome").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("total_area", F.sum("new_area").over(so_far))


def clearing_fronts(polys: DataFrame, distance: float, cell_size: float = SP.POLYGON_CELL_SIZE) -> DataFrame:
    """Polygons and their area per biome, year and the year in which their front opened.

    A polygon grows from those of earlier years within ``distance``. Its front opened in the earliest
    year that a chain of such polygons leads back to. Chains rise by a year at least with every step,
    so the rounds below are no more than there are years."""
    polys = session.cut_lineage(polys.select("uid", "biome", "year", "geom", "geom_area", *SP.BOX))
    half = distance / 2 * (1 + 1e-9)
    grown = polys.withColumns({c: F.col(c) + (half if c.endswith("max") else -half) for c in SP.BOX})
    first = F.broadcast(polys.groupBy("biome").agg(F.min("year").alias("first")))
    near = SP.gathered(grown.drop("geom_area"), cell_size, ["biome"]).join(first, "biome")
    found = session.cut_lineage(near.select("first", F.inline(G.growth_steps(F.col("members"), F.col("place"), distance, F.col("first")))))
    here = found.groupBy("uid").agg(F.min("front_year").alias("here"), F.min("first").alias("first"))
    fronts = session.cut_lineage(polys.select("uid", "year").join(here, "uid", "left").select(
        "uid", F.coalesce("here", "year").alias("front_year"), (F.col("here") > F.col("first")).alias("open")))
    # A front of the first year stays; the others may still lead further back through other cells.
    steps = session.cut_lineage(found.where(F.col("from").isNotNull()).select("from", "uid")
                                .join(fronts.where("open").select("uid"), "uid", "left_semi"))
    fronts = fronts.drop("open")
    while True:
        offered = (steps.join(fronts.withColumnRenamed("uid", "from"), "from")
                   .groupBy("uid").agg(F.min("front_year").alias("offered")))
        earlier = fronts.join(offered, "uid", "left").select(
            "uid", F.least("front_year", "offered").alias("front_year"), (F.col("offered") < F.col("front_year")).alias("moved"))
        earlier = session.cut_lineage(earlier)
        fronts = earlier.drop("moved")
        if earlier.where("moved").isEmpty():
            break
    return polys.join(fronts, "uid").groupBy("biome", "year", "front_year").agg(
        F.count(F.lit(1)).alias("polygons"), F.sum("geom_area").alias("area"))


def restated_totals(source: DataFrame) -> DataFrame:
    """Cleared polygons and area of each biome and mapping year as every yearly report gave them, and
    what changed since the report before.

    A report takes each polygon's latest version of its year or earlier. One pass over the versions
    tells what each of them adds to a report or takes away; reports are running sums of that."""
    rows = source.dropDuplicates(["uid", "updated_at"])
    shape = G.describe(G.repair(F.col("geom")))
    rows = rows.select("uid", "updated_at", "biome", mapping_year(F.col("class_name")).alias("year"), "srid", shape.alias("s"))
    counts = F.col("year").isNotNull() & (F.col("srid") == SRID) & ~F.col("s.empty")
    held = F.when(counts, F.struct("biome", "year", F.col("s.area").alias("area")))
    last = (rows.select("uid", "updated_at", held.alias("held"), F.year("updated_at").alias("report_year"))
            .groupBy("uid", "report_year").agg(F.max(F.struct("updated_at", "held")).alias("v"))
            .select("uid", "report_year", F.col("v.held").alias("now")))
    before = F.lag("now").over(Window.partitionBy("uid").orderBy("report_year"))
    steps = last.withColumn("old", before)
    same = (F.col("now.biome") == F.col("old.biome")) & (F.col("now.year") == F.col("old.year"))
    zero = F.lit(0.0)

    def step(side: str, polygons: int, added, changed, removed) -> Column:
        return F.struct(F.col(f"{side}.biome").alias("biome"), F.col(f"{side}.year").alias("year"), F.lit(polygons).alias("polygons"),
                        added.alias("added"), changed.alias("changed"), removed.alias("removed"))

    events = F.when(same, F.array(step("now", 0, zero, F.col("now.area") - F.col("old.area"), zero))).otherwise(F.array(
        step("now", 1, F.col("now.area"), zero, zero), step("old", -1, zero, zero, F.col("old.area"))))
    sums = [F.sum(c).alias(c) for c in ("polygons", "added", "changed", "removed")]
    moved = (steps.select("report_year", F.inline(events)).where("biome is not null")
             .groupBy("biome", "year", "report_year").agg(*sums))
    moved = session.cut_lineage(moved)                     # a row per biome, mapping year and report
    latest = source.agg(F.year(F.max("updated_at")).alias("latest"))
    reports = (moved.groupBy("biome", "year").agg(F.min("report_year").alias("first")).crossJoin(F.broadcast(latest))
               .select("biome", "year", F.explode(F.sequence("first", "latest")).alias("report_year")))
    so_far = Window.partitionBy("biome", "year").orderBy("report_year").rowsBetween(Window.unboundedPreceding, 0)
    filled = reports.join(moved, ["biome", "year", "report_year"], "left").fillna(0)
    polygons = F.sum("polygons").over(so_far)
    area = F.sum(F.col("added") + F.col("changed") - F.col("removed")).over(so_far)
    return filled.select("biome", "year", "report_year", polygons.alias("polygons"), F.when(polygons > 0, area).otherwise(0.0).alias("area"),
                         "added", "changed", "removed")


def nearest_zone(polys: DataFrame, shapes: DataFrame, start_radius: float = 0.5,
                 growth: float = 4.0) -> DataFrame:
    """Nearest zone for polygons that share no point with any zone. The search radius grows
    until every polygon has a zone within it; a zone farther than the radius can never beat one
    inside it, so the result is exact."""
    base = polys.select("uid", "geom", *SP.BOX)
    touching = intersections(base, shapes).select("uid").distinct()
    outside = base.join(touching, "uid", "left_anti")
    outside = session.cut_lineage(outside)
    # No polygon is farther from a zone than the two sides of the box around both together.
    boxes = shapes.select("zxmin", "zymin", "zxmax", "zymax").union(outside.select(*SP.BOX))
    extent = boxes.agg(F.min("zxmin"), F.min("zymin"), F.max("zxmax"), F.max("zymax")).first()
    span = extent[2] - extent[0] + extent[3] - extent[1] if extent[0] is not None else 0.0
    results = []
    radius = start_radius
    pending = outside
    while True:
        r = F.lit(float(radius))
        grown = pending.select("uid", "geom", (F.col("xmin") - r).alias("xmin"),
                               (F.col("ymin") - r).alias("ymin"),
                               (F.col("xmax") + r).alias("xmax"),
                               (F.col("ymax") + r).alias("ymax"))
        cands = SP.zone_candidates(grown, shapes, cell_size=max(radius, SP.ZONE_CELL_SIZE))
        dist = cands.select("uid", "gid", G.distance(F.col("geom"), F.col("zgeom")).alias("d"))
        best = (dist.where(F.col("d") <= r).groupBy("uid")
                .agg(F.min_by(F.struct("gid", "d"), F.struct("d", "gid")).alias("b"))
                .select("uid", F.col("b.gid").alias("gid"), F.col("b.d").alias("distance")))
        best = session.cut_lineage(best)
        results.append(best)
        pending = session.cut_lineage(pending.join(best.select("uid"), "uid", "left_anti"))
        if pending.isEmpty() or radius > span:
            break
        radius *= growth
    out = results[0]
    for r_ in results[1:]:
        out = out.unionByName(r_)
    return out


def overlapping_polygons(polys: DataFrame,
                         cell_size: float = SP.POLYGON_CELL_SIZE) -> DataFrame:
    polys = session.cut_lineage(polys.select("uid", "biome", "year", "geom", *SP.BOX))
    cells = SP.gathered(polys, cell_size, ["biome", "year"])
    found = cells.select("biome", "year", F.inline(G.overlaps(F.col("members"), F.col("place"))))
    return found.select("uid_a", "uid_b", "biome", "year", "overlap_area", "share")


def polygon_clusters(polys: DataFrame, cell_size: float = SP.POLYGON_CELL_SIZE,
                     max_rounds: int = 1000) -> DataFrame:
    """Connected components of polygons whose closed shapes share a point, per biome and year.

    Only polygons with at least one touching neighbour take part; each round hooks every node
    to the smallest label among its neighbours and then shortcuts labels (label of the label),
    which shortens long chains quickly. Labels only decrease and stay inside a component, so
    the final label is the smallest uid of the component."""
    polys = session.cut_lineage(polys.select("uid", "biome", "year", "geom", "geom_area", *SP.BOX))
    nodes = polys.select("uid", "biome", "year", "geom_area")
    cells = SP.gathered(polys.drop("geom_area"), cell_size, ["biome", "year"])
    edges = session.cut_lineage(cells.select(F.inline(G.touch_links(F.col("members"), F.col("place")))))
    edges = session.cut_lineage(edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = session.cut_lineage(
        edges.select(F.col("src").alias("uid")).distinct().withColumn("label", F.col("uid")))
    cached = None
    for round_no in range(max_rounds):
        offered = (edges.join(labels.withColumnRenamed("uid", "src"), "src")
                   .groupBy("dst").agg(F.min("label").alias("offer")))
        hooked = (labels.join(offered.withColumnRenamed("dst", "uid"), "uid", "left")
                  .select("uid", "label",
                          F.least("label", F.coalesce("offer", "label")).alias("hook")))
        parent = hooked.select(F.col("uid").alias("hook"), F.col("label").alias("up"))
        updated = (hooked.join(parent, "hook", "left")
                   .select("uid", F.least("hook", F.coalesce("up", "hook")).alias("new"),
                           "label")
                   .select("uid", F.col("new").alias("label"),
                           (F.col("new") < F.col("label")).alias("_moved"))).cache()
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if round_no % 4 == 3:
            # bound the recomputation a lost executor can cause
            labels = session.cut_lineage(labels)
        if cached is not None:
            cached.unpersist()
        cached = updated
        if moved == 0:
            break
    else:
        raise RuntimeError(f"clusters are not final after {max_rounds} rounds; raise max_rounds")
    members = nodes.join(labels, "uid", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.col("uid")))
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.sum("geom_area").alias("cluster_area"))
    return (members.join(sizes, "label")
            .select("uid", "biome", "year", F.col("label").alias("cluster"), "size",
                    "cluster_area"))


def zone_adjacency(zone: DataFrame, zone_layer: DataFrame,
                   cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    shapes = SP.repaired_zones(zone).join(F.broadcast(layer_map(zone_layer)), "gid")
    left = shapes.select("id_loi", F.col("gid").alias("uid"), F.col("zgeom").alias("geom"),
                         *[F.col(z).alias(b) for z, b in zip(SP.ZBOX, SP.BOX)])
    pairs = SP.self_pairs(left, cell_size, on=("id_loi",))
    border = pairs.select("id_loi", "uid", "b_uid",
                          F.inline(G.shared_border(F.col("geom"), F.col("b_geom"))))
    return border.select("id_loi", F.col("uid").alias("gid_a"), F.col("b_uid").alias("gid_b"),
                         "shared_length", "overlap")


def zone_containment(zone: DataFrame, zone_layer: DataFrame, child: int = 2, parent: int = 1,
                     cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    kids = layer_shapes(zone, zone_layer, child).select(
        F.col("gid").alias("uid"), F.col("zgeom").alias("geom"), F.col("zarea").alias("karea"),
        *[F.col(z).alias(b) for z, b in zip(SP.ZBOX, SP.BOX)])
    pairs = intersections(kids, layer_shapes(zone, zone_layer, parent), cell_size)
    positive = pairs.where(F.col("area") > 0)
    best = positive.groupBy("uid").agg(
        F.max_by(F.struct("gid", "covered", "area"), F.struct(F.col("area"), -F.col("gid")))
        .alias("b"), F.count(F.lit(1)).alias("parents"))
    return (kids.select("uid", "karea").join(best, "uid", "left")
            .select(F.col("uid").alias("gid"), F.col("b.gid").alias("parent_gid"),
                    F.when(F.col("karea") > 0, F.col("b.area") / F.col("karea")).alias("share"),
                    F.coalesce(F.col("b.covered"), F.lit(False)).alias("contained"),
                    F.coalesce(F.col("parents"), F.lit(0)).cast("long").alias("parents")))


def zone_stats(zone: DataFrame, zone_layer: DataFrame) -> DataFrame:
    layers = zone_layer.groupBy(F.col("gid_loinames").alias("gid")).agg(
        F.array_sort(F.collect_set("id_loi")).alias("layers"))
    i = G.describe(F.col("geom"))
    z = zone.select("gid", "geom", i.alias("i")).withColumn(
        "area", G.area(G.repair(F.col("geom"))))
    return (z.join(F.broadcast(layers), "gid", "left").select(
        "gid", F.coalesce(F.col("layers"), F.array().cast("array<bigint>")).alias("layers"),
        "area", F.col("i.vertices").alias("vertices"), F.col("i.parts").alias("parts"),
        F.col("i.holes").alias("holes"), F.col("i.valid").alias("valid"),
        F.col("i.xmin").alias("xmin"), F.col("i.ymin").alias("ymin"),
        F.col("i.xmax").alias("xmax"), F.col("i.ymax").alias("ymax")))


def hotspot_grid(polys: DataFrame, cell: float = 0.25) -> DataFrame:
    c = polys.select("biome", "year", "geom_area", G.centroid(F.col("geom")).alias("c"))
    s = F.lit(float(cell))
    return (c.where(F.col("c").isNotNull())
            .select("biome", "year", F.floor(F.col("c.x") / s).cast("int").alias("i"),
                    F.floor(F.col("c.y") / s).cast("int").alias("j"), "geom_area")
            .groupBy("biome", "year", "i", "j")
            .agg(F.count(F.lit(1)).alias("polygons"), F.sum("geom_area").alias("area")))


def clearing_rows(current: DataFrame) -> DataFrame:
    """Current rows with class 'dYYYY' and their mapping year (no geometry work)."""
    return current.withColumn("year", mapping_year(F.col("class_name"))).where(
        F.col("year").isNotNull())


SIZE_CLASSES = (
    # Upper bounds (km², exclusive) and labels of the delivered-area size classes.
    (0.0625, "<0.0625"), (0.25, "0.0625-0.25"), (1.0, "0.25-1"), (5.0, "1-5"),
    (10.0, "5-10"), (50.0, "10-50"),
)


def size_class(area_km: Column) -> Column:
    expr = F.when(area_km.isNull(), "unknown")
    for bound, label in SIZE_CLASSES:
        expr = expr.when(area_km < bound, label)
    return expr.otherwise(">=50")


def polygon_size_histogram(clearing: DataFrame) -> DataFrame:
    return (clearing.withColumn("size_class", size_class(F.col("area_km")))
            .groupBy("biome", "year", "size_class")
            .agg(F.count(F.lit(1)).alias("polygons"),
                 F.sum(F.coalesce(F.col("area_km"), F.lit(0.0))).alias("area_km")))


def biome_year_totals(clearing: DataFrame) -> DataFrame:
    area = F.coalesce(G.area(G.repair(F.col("geom"))), F.lit(0.0))
    clearing = clearing.withColumn("_area", area)
    return clearing.groupBy("biome", "year").agg(
        F.count(F.lit(1)).alias("polygons"),
        F.sum(F.coalesce(F.col("area_km"), F.lit(0.0))).alias("reported_km2"),
        F.count(F.when(F.col("area_km").isNull(), 1)).alias("missing_area"),
        F.sum("_area").alias("area"))


def state_year_totals(clearing: DataFrame) -> DataFrame:
    return clearing.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("polygons"),
        F.sum(F.coalesce(F.col("area_km"), F.lit(0.0))).alias("reported_km2"),
        F.count_distinct("biome").alias("biomes"))


def late_detections(clearing: DataFrame) -> DataFrame:
    end = F.make_date(F.col("year"), F.lit(7), F.lit(31))
    start = F.make_date(F.col("year") - 1, F.lit(7), F.lit(31))
    return clearing.groupBy("biome", "year").agg(
        F.count(F.lit(1)).alias("polygons"),
        F.count(F.when(F.col("image_date") > end, 1)).alias("late"),
        F.count(F.when(F.col("image_date") <= start, 1)).alias("early"),
        F.count(F.when(F.col("image_date").isNull(), 1)).alias("undated"),
    ).withColumn("late_share", F.col("late") / F.col("polygons"))


def area_quantiles(clearing: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("area_km", [0.5, 0.9, 0.99], accuracy)
    return (clearing.where(F.col("area_km").isNotNull()).groupBy("biome", "year")
            .agg(F.count(F.lit(1)).alias("polygons"), q.alias("q"))
            .select("biome", "year", "polygons", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


#: Polygons of one shape that a single task pairs with all others of that shape.
PAIR_BLOCK = 1000


def duplicate_polygons(current: DataFrame) -> DataFrame:
    """Pairs of different uids whose shapes are equal as point sets. A shape delivered very often is
    paired in blocks of ``PAIR_BLOCK`` polygons, so no task makes all pairs of one shape."""
    keyed = current.where(F.col("geom").isNotNull()).select(
        "uid", "class_name", G.canonical(F.col("geom")).alias("k")).where(
        F.col("k").isNotNull()).select("uid", "class_name", F.sha2(F.col("k"), 256).alias("k"))
    keyed = session.cut_lineage(keyed)
    blocks = keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "k", F.ceil(F.col("n") / PAIR_BLOCK).alias("blocks"))
    keyed = keyed.join(blocks, "k")
    a = keyed.select(F.col("uid").alias("uid_a"), F.col("class_name").alias("ca"), "k",
                     F.pmod(F.xxhash64("uid"), "blocks").alias("block"))
    b = keyed.select(F.col("uid").alias("uid_b"), F.col("class_name").alias("cb"), "k",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return (a.join(b, ["k", "block"]).where(F.col("uid_a") < F.col("uid_b"))
            .select("uid_a", "uid_b", (F.col("ca") == F.col("cb")).alias("same_class")))


def scene_year_totals(clearing: DataFrame) -> DataFrame:
    """Clearing polygons, delivered area and share of the biome-year per satellite scene and
    mapping year; a scene holding a large share points at a hot spot or a delivery problem."""
    per = clearing.groupBy("biome", "scene_id", "year").agg(
        F.count(F.lit(1)).alias("polygons"),
        F.sum(F.coalesce(F.col("area_km"), F.lit(0.0))).alias("reported_km2"))
    w = Window.partitionBy("biome", "year")
    return per.withColumn("share", F.col("polygons") / F.sum("polygons").over(w))


def revision_changes(source: DataFrame) -> DataFrame:
    """Per biome and year of the revised version: how many revisions changed the class, the
    delivered area or the geometry bytes of a polygon, compared with its previous version."""
    versions = source.dropDuplicates(["uid", "updated_at"]).select(
        "uid", "biome", "class_name", "area_km", "updated_at", F.md5(F.col("geom")).alias("_h"))
    w = Window.partitionBy("uid").orderBy("updated_at")
    prev = versions.select(
        "*", F.lag("class_name").over(w).alias("_pc"), F.lag("area_km").over(w).alias("_pa"),
        F.lag("_h").over(w).alias("_ph"), F.lag("updated_at").over(w).alias("_pt"))
    revised = prev.where(F.col("_pt").isNotNull()).withColumn("year", F.year("updated_at"))
    return revised.groupBy("biome", "year").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(~F.col("class_name").eqNullSafe(F.col("_pc")), 1)).alias("class_changed"),
        F.count(F.when(~F.col("area_km").eqNullSafe(F.col("_pa")), 1)).alias("area_changed"),
        F.count(F.when(~F.col("_h").eqNullSafe(F.col("_ph")), 1)).alias("shape_changed"))


def vertex_band(vertices: Column) -> Column:
    """Lower bound of the power-of-two band holding a vertex count (8 for 8..15); null for
    null or non-positive counts. Exact for every integer, not subject to log rounding."""
    v = vertices.cast("long")
    e0 = F.floor(F.log2(v))

    def two_to(e: Column) -> Column:
        return F.pow(F.lit(2.0), e).cast("long")

    e = (e0 - F.when(two_to(e0) > v, 1).otherwise(0)
         + F.when(two_to(e0 + 1) <= v, 1).otherwise(0))
    return F.when(v > 0, two_to(e))


def piece_size_profile(pieces: DataFrame) -> DataFrame:
    """Per biome-year and power-of-two vertex band: the pieces in the band, the polygons with a
    piece in it and the band's share of the biome-year's pieces, to tune the subdivide cap.

    The distinct polygon count is a two-stage aggregation keyed by (band, gid) first, so a hot
    biome-year spreads over many tasks; the share window runs over the few band rows only."""
    banded = pieces.select("biome", "year", "gid", vertex_band(F.col("vertices")).alias("band_lo"))
    per = banded.groupBy("biome", "year", "band_lo").agg(
        F.count(F.lit(1)).alias("pieces"), F.count_distinct("gid").alias("polygons"))
    w = Window.partitionBy("biome", "year")
    return per.select(
        "biome", "year", "band_lo", (F.col("band_lo") * 2 - 1).alias("band_hi"), "pieces",
        "polygons", (F.col("pieces") / F.sum("pieces").over(w)).alias("share"))
