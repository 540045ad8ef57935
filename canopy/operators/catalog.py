"""Catalog operators: resolve requested biomes to datasets, periods, classes and zones.

The catalog tables are small, fixed-size dimensions. Lookups that must find exactly one row
check that eagerly on the (tiny) job-sized result and raise ``LookupFailed`` so that a run fails
before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Biome keys the pipelines accept, as the operators type them (lower case).
KNOWN_BIOMES = (
    "pampa", "caatinga", "mata_atlantica", "pantanal", "amazon", "amazon_nf", "cerrado",
    "legal_amazon",
)
#: Dataset names are this prefix followed by the biome in capitals.
DATASET_PREFIX = "PRODES "
#: Name of the class the fact table records.
CLEARING_CLASS = "deforestation"
#: Reporting periods end on this month and day.
PERIOD_END_MONTH, PERIOD_END_DAY = 7, 31


class LookupFailed(RuntimeError):
    """A lookup that must match exactly one row matched none or several."""


def settle(df: DataFrame) -> DataFrame:
    """Compute a configuration-sized result once (one row per requested biome, year or layer;
    bounded by the job configuration, never by the data) and keep it as a local relation, so
    the checks and joins that follow do not re-run its lineage and always broadcast it."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def require_none(df: DataFrame, message: str) -> None:
    """Fail with ``message`` and a few offending rows when ``df`` is not empty."""
    bad = df.limit(5).collect()
    if bad:
        raise LookupFailed(f"{message}: {[r.asDict() for r in bad]}")


def trim_space(col: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def period_end(year: Column) -> Column:
    return F.make_date(year, F.lit(PERIOD_END_MONTH), F.lit(PERIOD_END_DAY))


def clearing_class(year: Column) -> Column:
    """Class label of clearing in a mapping year: 'd' followed by the year."""
    return F.concat(F.lit("d"), year.cast("string"))


def requested_biomes(job_config: DataFrame, known=KNOWN_BIOMES, fail_if_none: bool = True
                     ) -> DataFrame:
    """Normalize requested biomes: one row per trimmed biome with status ok, unknown or
    unconfigured, and for ok biomes the settings of the first configured row in table order
    (years and lois sorted and without repeats)."""
    rows = job_config.withColumn("_order", F.monotonically_increasing_id()).withColumn(
        "biome", trim_space(F.col("biome")))
    settings = F.struct(
        F.col("_order"), F.col("year"), F.col("id_data"),
        F.array_sort(F.array_distinct(F.filter("years", lambda y: y.isNotNull()))).alias("years"),
        F.array_sort(F.array_distinct(F.filter("lois", lambda y: y.isNotNull()))).alias("lois"),
    )
    per_biome = rows.groupBy("biome").agg(
        F.min(F.when(F.col("year").isNotNull(), settings)).alias("s"))
    is_known = F.col("biome").isin(list(known))
    out = per_biome.select(
        "biome",
        F.when(~is_known, "unknown").when(F.col("s").isNull(), "unconfigured")
        .otherwise("ok").alias("status"),
        F.when(is_known, F.col("s.year")).alias("year"),
        F.when(is_known, F.col("s.id_data")).alias("id_data"),
        F.when(is_known, F.col("s.years")).alias("years"),
        F.when(is_known, F.col("s.lois")).alias("lois"),
    )
    out = settle(out)
    if fail_if_none and out.where(F.col("status") == "ok").isEmpty():
        raise LookupFailed("no requested biome is known and configured")
    return out


def resolved_biomes(job_config: DataFrame, known=KNOWN_BIOMES) -> DataFrame:
    """The 'ok' rows of requested_biomes."""
    return requested_biomes(job_config, known).where(F.col("status") == "ok").drop("status")


def source_tables(job_config: DataFrame) -> DataFrame:
    """The delivery table of each biome, from its first configured row in table order; null where
    that row names none."""
    rows = job_config.where(F.col("year").isNotNull()).withColumn(
        "_order", F.monotonically_increasing_id())
    return settle(rows.groupBy(trim_space(F.col("biome")).alias("biome")).agg(
        F.min_by("source_table", "_order").alias("source_table")))


def configured_datasets(job_config: DataFrame, known=KNOWN_BIOMES) -> DataFrame:
    """One row per distinct trimmed biome: whether it has settings and is a known biome."""
    out = (job_config.select(trim_space(F.col("biome")).alias("biome"), "year")
           .groupBy("biome")
           .agg(F.max(F.col("year").isNotNull()).alias("has_year"))
           .select("biome", (F.col("has_year") & F.col("biome").isin(list(known)))
                   .alias("configured")))
    if out.where("configured").isEmpty():
        raise LookupFailed("no requested biome has settings")
    return out


def dataset_lookup(resolved: DataFrame, dataset: DataFrame, prefix: str = DATASET_PREFIX,
                   check: bool = True) -> DataFrame:
    """Dataset id of each biome: the one dataset whose name is ILIKE prefix + BIOME."""
    jobs = resolved.select("biome").distinct().withColumn(
        "pattern", F.concat(F.lit(prefix), F.upper("biome")))
    matched = jobs.join(F.broadcast(dataset.select("id", "name")),
                        F.ilike(F.col("name"), F.col("pattern")), "left")
    out = settle(matched.groupBy("biome").agg(
        F.min("id").alias("id_data"), F.count("id").cast("int").alias("matches")))
    if check:
        require_none(out.where(F.col("matches") != 1),
                     "each biome needs exactly one dataset named by the convention")
    return out


def _years(resolved: DataFrame) -> DataFrame:
    return resolved.select("biome", F.explode(F.array_distinct("years")).alias("year"))


def period_bounds(resolved: DataFrame, lookup: DataFrame, period: DataFrame,
                  check: bool = True) -> DataFrame:
    """Start of the dataset's single period ending on 31 July of each requested year."""
    items = _years(resolved).join(lookup.select("biome", "id_data"), "biome").withColumn(
        "end_date", period_end(F.col("year")))
    matched = items.join(
        F.broadcast(period.select("id_data", "end_date", "start_date")),
        ["id_data", "end_date"], "left")
    out = settle(matched.groupBy("biome", "year", "end_date").agg(
        F.count("start_date").alias("n"), F.min("start_date").alias("start_date")))
    if check:
        require_none(out.where(F.col("n") != 1),
                     "each year needs exactly one period ending on 31 July")
    return out.select("biome", "year", "start_date", "end_date")


def period_id_lookup(bounds: DataFrame, lookup: DataFrame, period: DataFrame,
                     check: bool = True) -> DataFrame:
    """Id of the period of the biome's dataset with the given start and end dates."""
    items = bounds.join(lookup.select("biome", "id_data"), "biome")
    matched = items.join(F.broadcast(period.select("id", "id_data", "start_date", "end_date")),
                         ["id_data", "start_date", "end_date"], "left")
    out = settle(matched.groupBy("biome", "year").agg(
        F.count("id").alias("n"), F.min("id").alias("id_period")))
    if check:
        require_none(out.where(F.col("n") != 1), "each year needs exactly one period id")
    return out.select("biome", "year", "id_period")


def class_id_lookup(lookup: DataFrame, dataset_class: DataFrame, land_class: DataFrame,
                    class_name: str = CLEARING_CLASS, check: bool = True) -> DataFrame:
    """Class-link id of the named class for each biome's dataset."""
    cls = land_class.where(F.col("name") == class_name).select(F.col("id").alias("id_class"))
    links = dataset_class.join(F.broadcast(cls), "id_class").select(
        F.col("id").alias("link"), "id_data")
    out = settle(lookup.select("biome", "id_data").join(F.broadcast(links), "id_data", "left")
                 .groupBy("biome").agg(F.count("link").alias("n"),
                                       F.min("link").alias("id_data_class")))
    if check:
        require_none(out.where(F.col("n") != 1),
                     f"each dataset needs exactly one link to class {class_name!r}")
    return out.select("biome", "id_data_class")


def latest_period(period: DataFrame) -> DataFrame:
    """Per dataset, the largest period id and the latest end date, each on its own."""
    return period.groupBy("id_data").agg(
        F.max("id").alias("max_id"), F.max("end_date").alias("max_end_date"))


def next_period(resolved: DataFrame, period: DataFrame, check: bool = True) -> DataFrame:
    """Decide per biome whether its ingest year needs a new period; new ids follow the largest
    id of the whole table in order of biome name."""
    jobs = resolved.select("biome", "id_data", "year").withColumn(
        "end_date", period_end(F.col("year")))
    latest = latest_period(period)
    existing = period.select(F.col("id").alias("existing_id"), "id_data", "end_date",
                             F.col("start_date").alias("existing_start"))
    top = period.agg(F.max("id").alias("top_id"))
    joined = (jobs.join(F.broadcast(latest), "id_data", "left")
              .join(F.broadcast(existing), ["id_data", "end_date"], "left")
              .crossJoin(F.broadcast(top)))
    action = (F.when(F.col("existing_id").isNotNull(), "exists")
              .when(F.col("max_end_date").isNotNull()
                    & (F.col("year") > F.year("max_end_date")), "added")
              .otherwise("failed"))
    step = settle(joined.withColumn("action", action))
    if check:
        require_none(step.where(F.col("action") == "failed"),
                     "ingest year is before the dataset's latest period or it has no periods")
    rank = F.sum(F.when(F.col("action") == "added", 1).otherwise(0)).over(
        Window.orderBy("biome").rowsBetween(Window.unboundedPreceding, 0))
    return step.select(
        "biome", "id_data", "action",
        F.when(F.col("action") == "exists", F.col("existing_id"))
        .when(F.col("action") == "added", F.col("top_id") + rank).alias("id"),
        F.when(F.col("action") == "exists", F.col("existing_start"))
        .when(F.col("action") == "added", F.col("max_end_date")).alias("start_date"),
        "end_date")


def work_plan(resolved: DataFrame, period_ids: DataFrame) -> DataFrame:
    """Work items: each distinct year of a biome with its own period, times each layer."""
    layers = resolved.select("biome", F.explode(F.array_distinct("lois")).alias("id_loi"))
    return (_years(resolved).join(layers, "biome")
            .join(period_ids, ["biome", "year"])
            .select("biome", "year", F.col("id_loi").cast("int"), "id_period"))


def work_plan_cross(resolved: DataFrame, period_ids: DataFrame) -> DataFrame:
    """Every year's pieces paired with every period of the biome, for comparison."""
    layers = resolved.select("biome", F.explode(F.array_distinct("lois")).alias("id_loi"))
    periods = period_ids.select("biome", F.col("year").alias("period_year"), "id_period")
    return (_years(resolved).join(periods, "biome").join(layers, "biome")
            .select("biome", "year", "period_year", F.col("id_loi").cast("int"), "id_period"))


def zone_membership(resolved: DataFrame, lookup: DataFrame, dataset_zone: DataFrame,
                    zone_layer: DataFrame, zone: DataFrame) -> DataFrame:
    """Zones enabled for each biome's dataset in its layers, one row per dataset link."""
    layers = resolved.select("biome", F.explode(F.array_distinct("lois")).alias("id_loi"))
    biome_layers = layers.join(lookup.select("biome", "id_data"), "biome")
    links = dataset_zone.select(F.col("id").alias("id_data_loi_loinames"), "id_data",
                                F.col("id_loi_loinames"))
    layer_rows = zone_layer.select(F.col("id").alias("id_loi_loinames"), "id_loi",
                                   F.col("gid_loinames").alias("gid"))
    return (biome_layers
            .join(F.broadcast(links), "id_data")
            .join(F.broadcast(layer_rows), ["id_loi_loinames", "id_loi"])
            .join(F.broadcast(zone.select("gid")), "gid")
            .select("biome", F.col("id_loi").cast("long"), "id_data_loi_loinames", "gid"))


def input_check(resolved: DataFrame, source: DataFrame) -> DataFrame:
    """Source row count of each configured biome's requested clearing year."""
    jobs = resolved.select("biome", "year").withColumn(
        "class_name", clearing_class(F.col("year")))
    counts = (source.join(F.broadcast(jobs.select("biome", "class_name")),
                          ["biome", "class_name"], "left_semi")
              .groupBy("biome", "class_name").count())
    return (jobs.join(counts, ["biome", "class_name"], "left")
            .select("biome", "year",
                    F.coalesce(F.col("count"), F.lit(0)).alias("source_rows"))
            .withColumn("present", F.col("source_rows") > 0))


def catalog_load(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Row count, null keys and repeated keys of each catalog table."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
        ).select(F.lit(name).alias("table"), "rows", "null_keys",
                 (F.col("rows") - F.col("distinct_keys") - F.col("null_keys"))
                 .alias("repeated_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dangling_references(refs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """For each (name, table, column, target, target column): rows, and rows whose value has
    no match in the target (nulls included)."""
    parts = []
    for name, df, col, target, tcol in refs:
        keys = target.select(F.col(tcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        joined = df.select(F.col(col).alias("_v")).join(
            F.broadcast(keys.withColumn("_hit", F.lit(True))), F.col("_v") == F.col("_k"),
            "left")
        parts.append(joined.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_hit").isNull(), 1)).alias("dangling"),
        ).select(F.lit(name).alias("name"), "rows", "dangling"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def period_integrity_check(period: DataFrame) -> DataFrame:
    """Flag each period as inverted, same_end, gap, overlap or ok against its predecessor."""
    ordered = Window.partitionBy("id_data").orderBy("end_date", "id")
    same_end = Window.partitionBy("id_data", "end_date")
    p = (period.withColumn("prev_end", F.lag("end_date").over(ordered))
         .withColumn("ends", F.count(F.lit(1)).over(same_end)))
    issue = (F.when(F.col("start_date") >= F.col("end_date"), "inverted")
             .when(F.col("ends") > 1, "same_end")
             .when(F.col("prev_end").isNull(), "ok")
             .when(F.col("start_date") > F.col("prev_end"), "gap")
             .when(F.col("start_date") < F.col("prev_end"), "overlap")
             .otherwise("ok"))
    return p.select("id", "id_data", "start_date", "end_date", issue.alias("issue"))
