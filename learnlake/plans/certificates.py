"""Certificate migration: asks for a new certificate in place of each old one from the registry.

An old certificate's badge names a template of its batch.  Where that template has a URL, an
event asks for the re-issue; certificates without one are listed as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.session import configure
from learnlake.sources.sinks import envelope
from learnlake.sources.tables import Tables, read_table


def migrate_certificates(registry: DataFrame, batches: DataFrame, batch_ids=None) -> tuple[DataFrame, DataFrame]:
    """(events, rejects) for unrevoked certificates of known batches.  ``batch_ids=None`` migrates every batch.

    Templates match by name in any case; of several, the one with the least id counts.
    """
    text = lambda column, path: F.get_json_object(column, f"$.{path}")
    old = registry.where(~F.coalesce("isrevoked", F.lit(False))).select(
        "id", "createdat", text("related", "courseId").alias("courseid"), text("related", "batchId").alias("batchid"),
        text("recipient", "id").alias("learner"), text("recipient", "name").alias("learner_name"),
        text("data", "issuedOn").alias("issued"), F.lower(text(text("data", "badge"), "criteria.narrative")).alias("wanted"))
    if batch_ids is not None:
        old = old.where(F.col("batchid").isin(*batch_ids))
    templates = batches.select("courseid", "batchid", F.explode("cert_templates").alias("template", "about")).groupBy(
        "courseid", "batchid", F.lower(F.col("about")["name"]).alias("wanted")).agg(
        F.min(F.struct("template", F.col("about")["url"].alias("url"))).alias("found"))
    known = old.join(batches.select("courseid", "batchid").distinct(), ["courseid", "batchid"], "left_semi")
    rows = known.join(templates, ["courseid", "batchid", "wanted"], "left")
    ok = F.coalesce("found.url", F.lit("")) != ""
    request = F.struct(F.col("id").alias("replaces"), "learner", "learner_name", "courseid", "batchid", "issued", "found.template", "found.url")
    event = envelope("CERTIFICATE_REISSUE", "id", "Certificate", request, F.unix_millis("createdat"), key_cols=("id",))
    return rows.where(ok).select("id", "courseid", "batchid", event.alias("value")), rows.where(~ok).select("id", "courseid", "batchid")


def migrate_certificates_job(spark: SparkSession, root: str, batch_ids=None) -> DataFrame:
    configure(spark)
    return migrate_certificates(read_table(spark, root, "certificate_registry"), Tables(spark, root).course_batches, batch_ids)[0]
