"""Stored tables that change in place: a merge rewrites only the buckets it touches.

    <table>/files/version=3/bucket=17/*.parquet   rows, by a hash of the table's ``by`` columns
    <table>/versions/version=3/*.parquet          which version's files hold each bucket, written last

Readers follow the newest finished version.  A change first finds the rows that it really alters,
then writes their buckets as a new version; the files of other buckets stay as they are and are
shared.  Within those buckets only rows that the change may concern are shuffled to meet it; the
others are copied by the task that reads them.  A run stopped before the list is written changes nothing, and may simply run again.
Files of earlier versions are left for readers that still use them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.session import ensure_checkpoint_dir
from learnlake.sources.sinks import upsert

BUCKETS = 64
# Bits in which the keys of a change are marked: 2 MB, however large the change.
SLOTS = 1 << 24
# Average files of a bucket from which a change also puts its files together again.
MANY_FILES = 100


def comparable(c: Column, kind: T.DataType) -> Column:
    """A value in a form that can be compared: maps become lists of entries in order."""
    if isinstance(kind, T.MapType):
        entries = F.map_entries(c)
        return F.array_sort(F.transform(entries, lambda e: F.struct(e["key"].alias("k"), comparable(e["value"], kind.valueType).alias("v"))))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: comparable(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[comparable(c[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return c


def split_by_keys(rows: DataFrame, others: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose key may be among those of ``others``, and the rows whose key certainly isn't.

    Hashes of the keys are marked in a bit set of limited size, which every task gets, so that no row is shuffled.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")
    word, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(63)))
    words = others.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    near = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(near).select(*rows.columns), marked.where(~near).select(*rows.columns)


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` with unique ``keys``, kept in buckets by some of them."""

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    by: tuple[str, ...]

    def _listed(self) -> tuple[int, dict[int, int]]:
        """The newest finished version (0 before the first), and for each filled bucket the version whose files hold it."""
        try:
            listed = self.spark.read.schema("bucket int, at int, version int").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        # One row for each bucket, and one without a bucket, so that an empty table has a version too.
        last = listed.agg(F.max("version")).first()[0] or 0
        return last, {r["bucket"]: r["at"] for r in listed.where((F.col("version") == last) & F.col("bucket").isNotNull()).collect()}

    def _list(self, version: int, held: dict[int, int]) -> None:
        rows = self.spark.createDataFrame([(None, None), *held.items()], "bucket int, at int")
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/version={version}")

    def version(self) -> int:
        return self._listed()[0]

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of all buckets or of some."""
        held = {b: v for b, v in self._listed()[1].items() if buckets is None or b in buckets}
        schema = self.spark.read.parquet(f"{self.path}/schema").schema
        if not held:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/files/version={v}/bucket={b}" for b, v in sorted(held.items())])

    def create(self, rows: DataFrame, shuffled: bool = True) -> None:
        """Start the table with ``rows``.

        A large table may be copied without being ``shuffled``: each task then writes files of its own for all buckets.
        """
        rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/schema")
        self._write(self._gathered(rows) if shuffled else self._placed(rows), None)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(BUCKETS)).cast("int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self._bucket())

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rows with those of a bucket together, so that they fill few files."""
        return self._placed(rows).hint("rebalance", "bucket")

    def _rewrite(self, touched: list[int], changes: DataFrame, change) -> None:
        """Write the touched buckets anew, with ``change`` applied to the rows that ``changes`` may concern."""
        rows = self.read(touched)
        near, far = split_by_keys(rows, changes, list(self.keys))
        if len(rows.inputFiles()) > MANY_FILES * len(touched):
            self._write(self._gathered(change(near).unionAll(far)), touched)
        else:
            self._write(self._gathered(change(near)).unionAll(self._placed(far)), touched)

    def _write(self, placed: DataFrame, replaced: list[int] | None) -> None:
        last, before = self._listed()
        files = f"{self.path}/files/version={last + 1}"
        # With a writer open for each bucket, rows need no sorting, which would spill wide ones to disk.
        writers = "spark.sql.maxConcurrentOutputFileWriters"
        usual = self.spark.conf.get(writers)
        self.spark.conf.set(writers, str(BUCKETS))
        try:
            placed.write.mode("overwrite").partitionBy("bucket").parquet(files)
        finally:
            self.spark.conf.set(writers, usual)
        filled = [r["bucket"] for r in self.spark.read.schema("bucket int").parquet(files).distinct().collect()]
        kept = {b: v for b, v in before.items() if replaced is not None and b not in replaced}
        self._list(last + 1, kept | dict.fromkeys(filled, last + 1))

    def _touched(self, keys: DataFrame) -> list[int]:
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def merge(self, changes: DataFrame) -> int:
        """Insert or update rows by key, only in the columns that ``changes`` supply; returns how many rows really changed."""
        ensure_checkpoint_dir(self.spark)
        supplied = [f for f in changes.schema.fields if f.name not in self.keys]
        stored = split_by_keys(self.read(), changes, list(self.keys))[0].select(*self.keys, F.struct(*[comparable(F.col(f.name), f.dataType).alias(f.name) for f in supplied]).alias("_stored"))
        asked = changes.withColumn("_asked", F.struct(*[comparable(F.col(f.name), f.dataType).alias(f.name) for f in supplied]))
        differing = asked.join(stored, list(self.keys), "left").where(~F.equal_null("_asked", "_stored"))
        real = differing.select(*changes.columns).checkpoint()
        if touched := self._touched(real):
            self._rewrite(touched, real, lambda rows: upsert(rows, real, list(self.keys)))
        return real.count()

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows of these keys."""
        ensure_checkpoint_dir(self.spark)
        stored = split_by_keys(self.read().select(*self.keys), keys, list(self.keys))[0]
        found = keys.select(*self.keys).distinct().join(stored, list(self.keys), "left_semi").checkpoint()
        if touched := self._touched(found):
            self._rewrite(touched, found, lambda rows: rows.join(found, list(self.keys), "left_anti").select(*rows.columns))
