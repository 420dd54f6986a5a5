"""Geography: location ancestry and the state administrators' school and district reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.jsontext import LOCATION_LEVELS, location_entries
from learnlake.operators.prefix import ordered_positions
from learnlake.sources.tables import Tables

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}

_CHAIN_SQL = """
WITH RECURSIVE chain AS (
  SELECT id AS start_id, type AS start_type, id AS cur_id, type AS cur_type, name AS cur_name,
         parentid AS cur_parent, 0 AS steps, array(id) AS seen
  FROM {locs}
  UNION ALL
  SELECT c.start_id, c.start_type, l.id, l.type, l.name, l.parentid, c.steps + 1, concat(c.seen, array(l.id))
  FROM chain c JOIN {locs} l ON l.id = c.cur_parent
  WHERE NOT array_contains(c.seen, l.id)
)
SELECT * FROM chain
"""


def location_ancestry(spark: SparkSession, locations: DataFrame) -> DataFrame:
    """Every location resolved up its parent chain (cycles stop before repeating a row)."""
    chain = spark.sql(_CHAIN_SQL, locs=locations.select("id", "type", "name", "parentid"))
    level_aggs = []
    for lvl in LOCATION_LEVELS:
        hit = F.min(F.when(F.col("cur_type") == lvl, F.struct("steps", "cur_id", "cur_name")))
        level_aggs.append(hit.alias(lvl))
    last = F.max(F.struct("steps", "cur_id", "cur_type", "cur_parent"))
    per = chain.groupBy("start_id", "start_type").agg(last.alias("last"), *level_aggs)
    cols = [F.col("start_id").alias("id"), F.col("start_type").alias("type")]
    for lvl in LOCATION_LEVELS:
        cols += [F.col(f"{lvl}.cur_id").alias(f"{lvl}_id"), F.col(f"{lvl}.cur_name").alias(f"{lvl}_name")]
    cols += [
        F.col("last.steps").alias("depth"),
        F.col("last.cur_id").alias("root_id"),
        F.coalesce((F.col("last.cur_type") == "state") & F.col("last.cur_parent").isNull(), F.lit(False)).alias("complete"),
    ]
    return per.select(*cols)


def geo_school_list(orgs: DataFrame, locations: DataFrame) -> DataFrame:
    """Numbered active schools per tenant slug with their district and optional block."""
    schools = orgs.where((F.col("status") == 1) & F.col("slug").isNotNull()).select(
        "slug", F.col("id").alias("school_id"), F.col("orgname").alias("school_name"), "channel", "externalid",
        F.explode(location_entries("orglocation")["id"]).alias("loc_id"),
    )
    located = schools.join(locations.select(F.col("id").alias("loc_id"), F.col("type").alias("loc_type"),
                                            F.col("name").alias("loc_name")), "loc_id")
    keys = ["slug", "school_id", "school_name", "channel", "externalid"]
    districts = located.where(F.col("loc_type") == "district").select(
        *keys, F.col("loc_id").alias("district_id"), F.col("loc_name").alias("district_name")
    )
    blocks = located.where(F.col("loc_type") == "block").select(
        "school_id", F.col("loc_id").alias("block_id"), F.col("loc_name").alias("block_name")
    ).distinct()
    rows = districts.distinct().join(blocks, "school_id", "left")
    order = [F.col("district_name").asc_nulls_first(), F.col("school_id").asc_nulls_first(), F.col("block_id").asc_nulls_first()]
    return ordered_positions(rows, "slug", order, position="index").select(
        "slug", "index", "school_id", "school_name", "channel",
        "district_id", "district_name", "block_id", "block_name", "externalid",
    )


def geo_tenant_counts(school_list: DataFrame) -> DataFrame:
    return school_list.groupBy("slug").agg(
        F.count_distinct("school_id").alias("schools"),
        F.count_distinct("district_id").alias("districts"),
        F.count_distinct("block_id").alias("blocks"),
    )


def geo_district_summary(school_list: DataFrame) -> DataFrame:
    per = school_list.groupBy("slug", "district_name").agg(
        F.count_distinct("block_id").alias("blocks"), F.count_distinct("externalid").alias("schools")
    )
    return ordered_positions(per, "slug", [F.col("district_name").asc_nulls_first()], position="index").select(
        "slug", "index", "district_name", "blocks", "schools"
    )


def geo_district_json(summary: DataFrame) -> DataFrame:
    """One compact JSON array of district summaries per slug, ordered by index."""
    doc = F.struct(
        F.col("index").alias("index"), F.col("district_name").alias("districtName"),
        F.col("blocks").alias("blocks"), F.col("schools").alias("schools"),
    )
    return summary.groupBy("slug").agg(F.to_json(F.array_sort(F.collect_list(doc)), JSON_KEEP_NULLS).alias("summary"))


def location_ancestry_job(spark: SparkSession, root: str) -> DataFrame:
    return location_ancestry(spark, Tables(spark, root).locations)


def geo_school_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_school_list(t.organisations, t.locations)


def geo_tenant_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_tenant_counts(geo_school_list(t.organisations, t.locations))


def geo_district_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_district_summary(geo_school_list(t.organisations, t.locations))


def geo_district_json_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo_district_json(geo_district_summary(geo_school_list(t.organisations, t.locations)))
