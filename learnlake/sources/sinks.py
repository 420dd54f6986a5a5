"""Sinks: report files, keyed writes on Parquet snapshots, event messages, day-merged
history, and sealed (encrypted) report files.

Keyed tables on files are immutable snapshots: an upsert or delete reads the current
snapshot and writes a new one at a new path, so a plan never overwrites what it reads
and a failed write leaves the previous snapshot intact.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.session import ensure_checkpoint_dir


class DuplicateKeyError(ValueError):
    """A change set holds the same key more than once."""


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint location for intermediate tables."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def set_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a stored intermediate table, computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stamp(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


# Standard CSV quoting, so that any text, line breaks and blanks at the ends included, reads back as written.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(df: DataFrame, path: str, fmt: str = "csv", partition_by=(), labels: dict | None = None,
                 mode: str = "errorifexists", placed: bool = False) -> None:
    """Write a report, one folder per partition value (for example one per batch or tenant).

    ``labels`` renames columns to their report labels; string nulls become ''.  Existing
    output at ``path`` is an error unless the caller passes another ``mode``.
    Rows are clustered on the partition columns first (a rebalance, which adaptive
    execution splits when one value is hot) so each task writes few files, unless the caller
    has ``placed`` them already.
    """
    out = df
    if labels:
        out = out.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
        partition_by = [labels.get(c, c) for c in partition_by]
    string_cols = [f.name for f in out.schema.fields if f.dataType.typeName() == "string"]
    out = out.na.fill("", subset=string_cols)
    complex_cols = [f.name for f in out.schema.fields if f.dataType.typeName() in ("map", "array", "struct")]
    if fmt == "csv":
        for c in complex_cols:
            out = out.withColumn(c, F.to_json(c))
    if partition_by and not placed:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode).partitionBy(*partition_by) if partition_by else out.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def finished_partitions(spark: SparkSession, path: str, column: str, fmt: str = "csv") -> DataFrame | None:
    """Values of ``column`` already committed under ``path`` (None when nothing is there yet)."""
    from pyspark.sql.utils import AnalysisException

    try:
        # Declared as text: inferred types would turn an id like 0114 into 114.
        done = spark.read.format(fmt).schema(f"`{column}` string").load(path).distinct()
        done.limit(1).count()
        return done
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_resumable(df: DataFrame, path: str, partition_col: str, fmt: str = "csv", labels: dict | None = None) -> None:
    """Write one folder per ``partition_col`` value, skipping values a previous run committed.

    Spark's commit protocol publishes a job's files only when the job succeeds, so the
    folders present under ``path`` are exactly the finished partitions of earlier runs;
    a restarted run appends the rest.
    """
    label = (labels or {}).get(partition_col, partition_col)
    done = finished_partitions(df.sparkSession, path, label, fmt)
    if done is None:
        todo = df
    else:
        finished = done.select(F.col(label).alias("_done"))
        todo = df.join(finished, df[partition_col].cast("string") == F.col("_done"), "left_anti")
    write_report(todo, path, fmt=fmt, partition_by=[partition_col], labels=labels, mode="append")


def write_dated_report(df: DataFrame, root: str, report: str, day: dt.date, **kw) -> tuple[str, str]:
    """Write the report under ``<root>/<report>/<yyyyMMdd>`` and replace the ``latest`` copy.

    The copy is made from the files just written, so the report's plan runs once.  An existing
    dated folder is an error unless the caller passes another ``mode``.
    """
    dated = f"{root.rstrip('/')}/{report}/{stamp(day)}"
    latest = f"{root.rstrip('/')}/{report}/latest"
    write_report(df, dated, **kw)
    fmt, labels, parts = kw.get("fmt", "csv"), kw.get("labels") or {}, kw.get("partition_by", ())
    written = read_report(df, dated, fmt=fmt, labels=labels, partition_by=parts)
    write_report(written, latest, fmt=fmt, partition_by=[labels.get(c, c) for c in parts], mode="overwrite")
    return dated, latest


def read_report(df: DataFrame, path: str, fmt: str = "csv", labels: dict | None = None, partition_by=()) -> DataFrame:
    """The files that :func:`write_report` wrote for ``df`` under ``path``, with their labels.

    Columns have the report's own types (text in CSV), since inferred ones would change ids like 0114.
    """
    labels = labels or {}
    fields = [(f.name in partition_by, T.StructField(labels.get(f.name, f.name), T.StringType() if fmt == "csv" else f.dataType))
              for f in df.schema.fields]
    schema = T.StructType([f for part, f in fields if not part] + [f for part, f in fields if part])
    options = CSV_OPTIONS | {"multiLine": True} if fmt == "csv" else {}
    return df.sparkSession.read.format(fmt).schema(schema).options(**options).load(path)


def present(df: DataFrame, labels: dict, order: list[str] | None = None, batch_column: str | None = None) -> DataFrame:
    """Report form: labelled columns, fixed ones first in ``order`` and the rest after,
    string nulls as '', and batch ids prefixed ``BatchId_``."""
    out = df
    if batch_column:
        out = out.withColumn(batch_column, F.concat(F.lit("BatchId_"), F.col(batch_column)))
    first = [c for c in (order or []) if c in out.columns]
    rest = [c for c in out.columns if c not in first]
    out = out.select(*[F.col(c).alias(labels.get(c, c)) for c in first + rest])
    strings = [f.name for f in out.schema.fields if f.dataType.typeName() == "string"]
    return out.na.fill("", subset=strings)


def ensure_columns(df: DataFrame, defaults: dict) -> DataFrame:
    """Add columns a pivot or a sparse map did not produce, with typed default values."""
    out = df
    for name, (value, dtype) in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    return out


def write_profiles(df: DataFrame, path: str, key: str = "userid", mode: str = "errorifexists") -> None:
    """Write the profile cache: rows without a key dropped, arrays and maps stored as JSON text."""
    out = df.where(F.col(key).isNotNull())
    for f in out.schema.fields:
        if f.dataType.typeName() in ("array", "map", "struct"):
            out = out.withColumn(f.name, F.to_json(f.name))
    out.hint("rebalance", key).write.mode(mode).parquet(path)


def snapshot_rollup(df: DataFrame, dims: list[str], renames: dict | None = None, day_col: str | None = None,
                    count_as: str | None = "count") -> DataFrame:
    """Analytics-store rollup: rename fields, then collapse identical dimension rows (per day
    when ``day_col`` is given) into one segment row, optionally counting the rows folded in."""
    renames = renames or {}
    out = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
    keys = ([day_col] if day_col else []) + [renames.get(c, c) for c in dims]
    if count_as:
        return out.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
    return out.select(*keys).distinct()


def check_unique(changes: DataFrame, keys: list[str]) -> None:
    """Reject change sets that carry one key twice (a bounded check: it stops at the first hit)."""
    if changes.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count() > 0:
        raise DuplicateKeyError(f"change set repeats a key over {keys}")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Insert or update rows by key, touching only the columns the change set supplies.

    A supplied column replaces the stored value even when the new value is null; columns
    the change set does not carry keep their stored values.  New keys get nulls there.  The
    result fails when it is computed if ``changes`` repeat a key, as either row could win.
    """
    supplied = [c for c in changes.columns if c not in keys]
    t = target.alias("t")
    # Rows of a key are already together for the join, so looking at the next one moves no data.
    following = F.lead(F.lit(True)).over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    repeated = F.raise_error(F.lit(f"change set repeats a key over {keys}")).cast("boolean")
    c = changes.withColumn("_present", F.when(following, repeated).otherwise(F.lit(True))).alias("c")
    joined = t.join(c, keys, "full_outer")
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in supplied:
            cols.append(F.when(F.col("c._present"), F.col(f"c.{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            cols.append(F.col(f"t.{name}").alias(name))
    return joined.select(*cols)


def delete_keys(target: DataFrame, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(target without the keys, audit copy of the deleted rows)."""
    k = rows.select(*keys).distinct()
    return target.join(k, keys, "left_anti"), target.join(k, keys, "left_semi")


def write_snapshot(df: DataFrame, path: str, cluster_by=()) -> str:
    """Write a new immutable snapshot (optionally clustered by columns) and return its path."""
    out = df.hint("rebalance", *cluster_by) if cluster_by else df
    out.write.mode("errorifexists").parquet(path)
    return path


def event_messages(df: DataFrame, key_cols=()) -> DataFrame:
    """One JSON message per row as ``value`` (plus an optional message ``key``)."""
    cols = [F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")]
    if key_cols:
        cols.insert(0, F.concat_ws("_", *key_cols).alias("key"))
    return df.select(*cols)


def envelope(eid: str, object_id, object_type: str, edata, ets, actor_id: str = "system", actor_type: str = "System",
             channel=None, pdata_id: str = "learnlake", key_cols=()) -> "F.Column":
    """An event document with actor, context, object, data, time and a message id.

    The message id is derived from the event type and its key columns, so re-running a
    job re-emits the same id instead of a random one.
    """
    mid = F.md5(F.concat_ws("_", F.lit(eid), *[F.col(c) if isinstance(c, str) else c for c in key_cols]))
    return F.to_json(F.struct(
        F.lit(eid).alias("eid"),
        ets.alias("ets") if not isinstance(ets, str) else F.col(ets).alias("ets"),
        mid.alias("mid"),
        F.struct(F.lit(actor_id).alias("id"), F.lit(actor_type).alias("type")).alias("actor"),
        F.struct((channel if channel is not None else F.lit(None).cast("string")).alias("channel"),
                 F.struct(F.lit(pdata_id).alias("id")).alias("pdata")).alias("context"),
        F.struct((F.col(object_id) if isinstance(object_id, str) else object_id).alias("id"), F.lit(object_type).alias("type")).alias("object"),
        edata.alias("edata"),
    ))


def write_events(df: DataFrame, path_or_topic: str, dry_run: bool = True, key_cols=(), kafka_options: dict | None = None,
                 mode: str = "errorifexists") -> None:
    """Send messages to a topic, or on a dry run write them as JSON lines to files."""
    msgs = event_messages(df, key_cols)
    if dry_run:
        msgs.select("value").write.mode(mode).text(path_or_topic)
    else:
        (msgs.write.format("kafka").options(**(kafka_options or {})).option("topic", path_or_topic).save())


def merge_days(history_path: str, rows: DataFrame, day_col: str = "day") -> None:
    """Fold rows into a history partitioned by day, replacing exactly the days the rows carry.

    Dynamic partition overwrite rewrites only the touched day folders, so re-running a
    day is idempotent and a stop between days leaves every finished day in place.
    """
    (rows.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(history_path))


# ---------------------------------------------------------------- protected values and sealed report files

PLAIN_LEVEL = "PLAIN_DATASET"


def protect_values(df: DataFrame, level, text_key, keep=()) -> DataFrame:
    """``df`` with every value but those in ``keep`` encrypted (AES-GCM, base64) under its row's key.

    Rows of the plain level stay readable.  No readable copy of the others reaches the disk, as
    values are encrypted before they are written.
    """
    def protected(f: T.StructField):
        text = F.to_json(f.name) if f.dataType.typeName() in ("map", "array", "struct") else F.col(f.name).cast("string")
        return F.when(F.equal_null(level, F.lit(PLAIN_LEVEL)), text).otherwise(
            F.base64(F.aes_encrypt(text, _wrap_key(text_key), F.lit("GCM")))).alias(f.name)

    return df.select(*[F.col(f.name) if f.name in keep else protected(f) for f in df.schema.fields])


SEAL_LEVEL = "PASSWORD"


def _wrap_key(text_key):
    """A 256-bit key derived from the request's text key (text or a column)."""
    return F.unhex(F.sha2(F.lit(text_key), 256))


def seal_files(files: DataFrame, text_key: str, level: str = SEAL_LEVEL) -> DataFrame:
    """Encrypt each file with a fresh 256-bit content key (AES-GCM), wrapped by the text key.

    ``files`` is a ``binaryFile`` scan (path, content).  The content key is drawn per file
    on the executor; only its wrapped form leaves the row.  It comes from the random first
    twelve bytes that each AES-GCM encryption draws from the platform's secure generator.
    """
    draws = [F.substring(F.aes_encrypt(F.concat("path", F.lit(f"#{i}")), _wrap_key(text_key), F.lit("GCM")), 1, 12) for i in range(3)]
    keyed = files.select("path", "content", F.unhex(F.sha2(F.concat(*draws), 256)).alias("_k"))
    return keyed.select(
        "path",
        F.lit(level).alias("level"),
        F.base64(F.aes_encrypt(F.col("_k"), _wrap_key(text_key), F.lit("GCM"))).alias("wrapped_key"),
        F.aes_encrypt("content", F.col("_k"), F.lit("GCM")).alias("ciphertext"),
    )


def unseal_files(sealed: DataFrame, text_key: str) -> DataFrame:
    """Recover (path, content) from sealed rows."""
    k = F.aes_decrypt(F.unbase64("wrapped_key"), _wrap_key(text_key), F.lit("GCM"))
    return sealed.select("path", F.aes_decrypt("ciphertext", k, F.lit("GCM")).alias("content"))


def read_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
