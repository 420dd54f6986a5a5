"""Applying consent decisions to personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DROP = "drop"
BLANK = "blank"


def apply_consent(df: DataFrame, flags: DataFrame, keys: list[str], pii: list[str], mode: str = DROP,
                  custodians: DataFrame | None = None) -> DataFrame:
    """Gate personal columns on consent.

    ``flags`` carries ``keys`` plus a boolean ``consented``.  ``drop`` keeps consenting rows
    only (and never rows whose ``rootorgid`` is a custodian tenant); ``blank`` keeps every
    row and empties the personal columns of the others.
    """
    rows = df.join(flags.select(*keys, F.col("consented").alias("_consented")), keys, "left")
    ok = F.coalesce(F.col("_consented"), F.lit(False))
    if mode == DROP:
        rows = rows.where(ok)
        if custodians is not None:
            rows = rows.join(custodians.select("rootorgid"), "rootorgid", "left_anti")
        return rows.drop("_consented")
    if mode == BLANK:
        for c in pii:
            rows = rows.withColumn(c, F.when(ok, F.col(c)).otherwise(F.lit("")))
        return rows.drop("_consented")
    raise ValueError(f"unknown consent mode: {mode}")


def resolve_policy(requests: DataFrame, policies: DataFrame, tenant_col: str = "tenant_id",
                   level_col: str = "security_level") -> DataFrame:
    """Security level per request: the request's own level when non-empty, else its tenant's.

    ``policies`` holds one row per tenant (tenant_id, security_level, pii_fields); the
    tenant's list of personal-data fields rides along for the caller's checks.
    """
    p = policies.select(F.col("tenant_id").alias(tenant_col), F.col("security_level").alias("_tenant_level"), "pii_fields")
    rows = requests.join(p, tenant_col, "left")
    return rows.withColumn(level_col, F.coalesce(F.nullif(F.col(level_col), F.lit("")), F.col("_tenant_level"))).drop("_tenant_level")
