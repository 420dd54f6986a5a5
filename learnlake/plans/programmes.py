"""Programme user report: who takes part in which programme, where, and with what consent.

Names and contacts appear only for members whose latest consent record for the programme's
organisation is active.  Callers choose the members by conditions given as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.crypto import decrypt_or_keep
from learnlake.functions.text import quote
from learnlake.operators.spec import where_spec
from learnlake.session import configure
from learnlake.sources.tables import Tables, read_table

FILTER_COLUMNS = ("program_id", "organisation_id", "user_type", "created_at", "updated_at")
PLACES = ("state", "district", "block", "school")


def latest_consent(consents, consumer):
    """The newest record for ``consumer``; of equally new ones an active one does not win."""
    own = F.filter(consents, lambda c: c["consumer_id"] == consumer)
    return F.array_max(F.transform(own, lambda c: F.struct(
        c["last_updated_on"].alias("at"), (F.lower(F.trim(F.coalesce(c["status"], F.lit("")))) != "active").alias("withdrawn"))))


def program_user_report(programmes: DataFrame, users: DataFrame, key: str, salt: str, spec: list[dict] | None = None) -> DataFrame:
    """One row per programme and member, sorted by place; text that people typed is quoted for spreadsheets."""
    members = where_spec(programmes, spec or [], FILTER_COLUMNS)
    consent = latest_consent(F.col("consents"), F.col("organisation_id"))
    email, _ = decrypt_or_keep("email", key, salt)
    phone, _ = decrypt_or_keep("phone", key, salt)
    people = users.select(F.col("id").alias("user_id"), F.concat_ws(" ", "firstname", "lastname").alias("name"),
                          email.alias("email"), phone.alias("phone"))
    rows = members.withColumn("consent", consent).join(people, "user_id", "left")
    agreed = F.coalesce(~F.col("consent.withdrawn"), F.lit(False))
    return rows.select(
        "program_id", quote("program_name").alias("programme"), "user_id", "user_type",
        *[F.try_element_at("user_locations", F.lit(f"{p}_name")).alias(p) for p in PLACES],
        F.coalesce("pii_consent_required", F.lit(True)).alias("consent_needed"), agreed.alias("consent_given"),
        F.when(agreed, F.col("consent.at")).alias("consent_at"), F.when(agreed, quote("name")).alias("name"),
        F.when(agreed, F.col("email")).alias("email"), F.when(agreed, F.col("phone")).alias("phone"),
    ).orderBy(*PLACES, "program_id", "user_id")


def program_user_report_job(spark: SparkSession, root: str, key: str, salt: str, spec: list[dict] | None = None) -> DataFrame:
    configure(spark)
    return program_user_report(read_table(spark, root, "programme_enrolments"), Tables(spark, root).user_accounts, key, salt, spec)
