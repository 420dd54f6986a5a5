"""What users declared about themselves to a tenant, as a list of points to settle.

An administrator uses it to confirm or correct declarations, so every row sets what was
declared beside what the platform knows and names the differences.  Only declarations to an
organisation that the user has an active consent with are shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.crypto import decrypt_or_keep
from learnlake.plans.users import build_user_profiles
from learnlake.sources.tables import Tables, read_table


def declared_user_report(declarations: DataFrame, consents: DataFrame, users: DataFrame, memberships: DataFrame,
                         orgs: DataFrame, locations: DataFrame, key: str, salt: str) -> DataFrame:
    """One row per declaration with ``to_settle``, the names of its points that need a decision.

    ``school code``: no active school of the tenant has it.  ``school``: the user belongs to another
    one.  ``email`` and ``phone``: declared, but not the one in the profile, as far as that can be
    decrypted.  ``account``: it is gone.
    """
    agreed = consents.where((F.lower(F.trim("status")) == "active") & (F.lower("object_type") == "organisation"))
    shown = declarations.join(agreed.select(F.col("user_id").alias("userid"), F.col("consumer_id").alias("orgid")), ["userid", "orgid"], "left_semi")
    tenants = orgs.where(F.col("channel").isNotNull()).select(F.col("id").alias("orgid"), F.col("channel").alias("tenant"))

    def declared(name: str) -> Column:
        return F.nullif(F.trim(F.try_element_at("userinfo", F.lit(f"declared-{name}"))), F.lit(""))

    rows = shown.join(tenants, "orgid").select(
        "tenant", "userid", "persona", "status", F.coalesce("updatedon", "createdon").alias("declared_on"),
        F.struct(decrypt_or_keep(declared("email"), key, salt)[0].alias("email"), decrypt_or_keep(declared("phone"), key, salt)[0].alias("phone"),
                 declared("school-name").alias("school"), declared("school-udise-code").alias("school_code"),
                 declared("ext-id").alias("staff_id")).alias("declared"))
    # The codes of a tenant's schools: several schools may share one.
    schools = orgs.where((F.col("organisationtype") == "2") & (F.col("status") == 1)).groupBy(
        F.col("channel").alias("tenant"), F.col("externalid").alias("school_code")).agg(F.min("orgname").alias("registered_school"))
    rows = rows.withColumn("school_code", F.col("declared.school_code")).join(schools, ["tenant", "school_code"], "left")

    told = users.join(rows.select(F.col("userid").alias("id")).distinct(), "id", "left_semi")
    contacts = told.select(F.col("id").alias("userid"), *[F.struct(
        decrypt_or_keep(c, key, salt)[0].alias("value"), (decrypt_or_keep(c, key, salt)[1] | (F.coalesce(c, F.lit("")) == "")).alias("known")).alias(c)
        for c in ("email", "phone")])
    known = build_user_profiles(told, memberships, orgs, locations).join(contacts, "userid").select(
        "userid", F.concat_ws(" ", "firstname", "lastname").alias("person"),
        F.col("email.known").alias("email_known"), F.col("phone.known").alias("phone_known"),
        F.struct(F.col("email.value").alias("email"), F.col("phone.value").alias("phone"), F.col("schoolname").alias("school"), F.col("schooludisecode").alias("school_code"),
                 F.concat_ws(" / ", "state", "district", "block", "cluster").alias("place"), F.col("usertype").alias("role")).alias("profile"))

    def differs(point: str, rule=F.col) -> Column:
        return F.col(f"declared.{point}").isNotNull() & ~F.equal_null(rule(f"declared.{point}"), rule(f"profile.{point}"))

    points = {
        "account": F.col("profile").isNull(),
        "school code": F.col("declared.school_code").isNotNull() & F.col("registered_school").isNull(),
        "school": F.col("registered_school").isNotNull() & differs("school_code"),
        "email": F.col("email_known") & differs("email", F.lower),
        "phone": F.col("phone_known") & differs("phone"),
    }
    named = F.array_compact(F.array(*[F.when(open_, F.lit(name)) for name, open_ in points.items()]))
    return rows.join(known, "userid", "left").select(
        "tenant", named.alias("to_settle"), "userid", "person", "persona", "status", "declared_on", "declared", "profile", "registered_school")


def declared_user_report_job(spark: SparkSession, root: str, key: str, salt: str) -> DataFrame:
    t = Tables(spark, root)
    return declared_user_report(read_table(spark, root, "user_declarations"), t.user_consents, t.user_accounts, t.user_memberships,
                                t.organisations, t.locations, key, salt)
