"""Scans of the keyed platform tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a folder of
files).  Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet
reader, so a job that touches two columns of a wide table reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.schemas import SCHEMAS
from learnlake.session import configure

TABLE_NAMES = (
    "locations",
    "organisations",
    "content_catalog",
    "content_hierarchy",
    "user_accounts",
    "user_memberships",
    "user_consents",
    "course_batches",
    "user_enrolments",
    "assessment_attempts",
    "activity_aggregates",
    "telemetry_lines",
    "export_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", options: dict | None = None,
               schema=None) -> DataFrame:
    """Scan one table; ``fmt``/``options``/``schema`` select any Spark data source."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    return reader.load(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Scan a relational table; filters applied to the result are pushed to the database.

    ``predicates`` splits the read into one partition per condition.
    """
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})


def read_id_list(spark: SparkSession, path: str, column: str = "courseid") -> DataFrame:
    """A header CSV of ids (for example the courses a metrics run covers), repeats removed."""
    return spark.read.option("header", True).csv(path).select(F.trim(F.col(column)).alias(column)).where(
        F.col(column).isNotNull() & (F.col(column) != "")
    ).distinct()


def profiles_with_username(users: DataFrame) -> DataFrame:
    """User rows with ``username``: first and last name joined by one space, nulls skipped."""
    return users.withColumn("username", F.concat_ws(" ", "firstname", "lastname"))


@dataclass
class Tables:
    """Lazy accessor for the tables under one root folder.

    ``Tables(spark, root).user_enrolments`` scans on first use with the table's declared
    schema and reuses the same DataFrame afterwards, so self-joins share one scan node.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        configure(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, schema=SCHEMAS[name])
        return self._cache[name]
