"""How the words of each source of documents differ from those of others in its language.

For every pair of sources and for every source's most typical terms, differences are summed or
ranked over a language's whole vocabulary.  Terms that occur equally often in a source and in
its language are alike to every measure, so they are handled as cells (count in the source,
count in the language): measures are computed once for each cell, cells are ranked by how many
terms the better ones hold, and only the cells that reach the report are turned back into terms.

All numbers are whole: a term's share of a text is one plus its smoothed frequency in billionths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.llm.tables import text_table

# Bytes of UTF-8 in lower case, with a blank for what separates terms: all ASCII characters but letters.
LOWERED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
DOCUMENTS = 3
TOP = 200
GROUP = ["lang", "source"]


def share(count: Column, total: Column, terms: Column) -> Column:
    """One plus the billionths of a vocabulary of ``terms`` that a count has, smoothed by one occurrence of each term.

    Where there is no vocabulary, every share is a whole billion; no sum uses it.
    """
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """The squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each group in a batch of (lang, source, text): occurrences ``n`` and the documents ``docs`` that hold it."""
    for batch in batches:
        langs, sources, texts = batch.columns
        # Groups and terms get numbers in the order in which they come.
        groups, terms = defaultdict(count().__next__), defaultdict(count().__next__)
        group = np.fromiter(map(groups.__getitem__, zip(langs.to_pylist(), sources.to_pylist())), np.int64, len(texts))
        found = [np.empty(0, np.int64)]
        for text in texts:
            words = text.as_py().encode().translate(LOWERED).split()
            found.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
        doc, term, width = np.repeat(np.arange(len(texts)), list(map(len, found[1:]))), np.concatenate(found), max(1, len(terms))
        each, n = np.unique(group[doc] * width + term, return_counts=True)
        # With counts, numpy sorts, which is much quicker here than its table of distinct values.
        once, _ = np.unique(doc * width + term, return_counts=True)
        docs = np.unique(group[once // width] * width + once % width, return_counts=True)[1]
        lang, source = (pa.array([key[i] for key in groups], pa.string()).take(pa.array(each // width)) for i in (0, 1))
        names = pa.array(list(terms), pa.binary()).cast(pa.string()).take(pa.array(each % width))
        yield pa.RecordBatch.from_arrays([lang, source, names, pa.array(n), pa.array(docs)], names=[*GROUP, "term", "n", "docs"])


def kept_terms(docs: DataFrame, documents: int = DOCUMENTS, text: str = "text") -> DataFrame:
    """Per lang its terms in enough documents: occurrences ``lang_n``, and ``held``, the sources with the occurrences ``n`` in each."""
    counts = docs.select(*GROUP, text).mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    # All counts of a term meet once, so that those of its sources need no further exchange.
    sources = counts.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return sources.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("held")
    ).where(F.col("docs") >= documents).drop("docs")


def by_source(kept: DataFrame) -> DataFrame:
    """A row for each source that holds a kept term."""
    return kept.select("lang", "term", "lang_n", F.inline("held"))


def with_totals(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """Every group with the terms ``v`` and occurrences ``lang_total`` of its lang and its own occurrences ``total``."""
    own = by_source(kept).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    zero = {"v": 0, "lang_total": 0, "total": 0}
    return groups.join(own, GROUP, "left").join(lang, "lang", "left").na.fill(zero)


def typical_terms(kept: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` terms of each group by how far their share there is above that in the lang, ties in UTF-8 order."""
    cells = by_source(kept).groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")).join(totals, GROUP)
    shares = cells.withColumn("p", share(F.col("n"), F.col("total"), F.col("v"))).withColumn(
        "q", share(F.col("lang_n"), F.col("lang_total"), F.col("v")))
    valued = shares.where(F.col("p") > F.col("q")).withColumn("value", divergence(F.col("p"), F.col("q")))
    # Cells of equal value rank together.  As each holds a term, the best ``top`` values are enough.
    values = valued.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    ranked = values.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("terms").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = ranked.withColumn("before", before).where(F.col("before") < top).select(*GROUP, "value", "before")
    chosen = valued.select(*GROUP, "n", "lang_n", "value").join(reached, [*GROUP, "value"])
    within = Window.partitionBy(*GROUP, "value", "before").orderBy("term")
    expanded = by_source(kept).join(chosen, [*GROUP, "n", "lang_n"]).withColumn("place", F.row_number().over(within)).where(F.col("place") <= top)
    return expanded.withColumn("rank", F.col("before") + F.col("place")).where(F.col("rank") <= top).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", F.col("rank").cast("int").alias("rank"))


def source_pairs(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """For each group every other source of its lang, ranked by their summed divergence over all kept terms.

    The sum starts from the value that all terms would have if neither source held them.  Terms that
    only one of the two is known to hold are added by their count there, and a correction follows
    for terms that both hold, so no term is looked at for sources without it.
    """
    def side(name: str) -> DataFrame:
        return totals.select("lang", F.col("source").alias(f"{name}_source"), F.col("total").alias(f"{name}_total"), "v")

    def value(a, b) -> Column:
        return divergence(share(F.lit(a) if isinstance(a, int) else a, F.col("a_total"), F.col("v")),
                          share(F.lit(b) if isinstance(b, int) else b, F.col("b_total"), F.col("v")))

    pair = ["lang", "a_source", "b_source"]
    sources = side("a").join(side("b").drop("v"), "lang").where(~F.equal_null("a_source", "b_source"))
    none = sources.select(*pair, (F.col("v") * value(0, 0)).alias("value"))
    counts = by_source(kept).groupBy(*GROUP, "n").agg(F.count(F.lit(1)).alias("terms"))
    own = [counts.withColumnRenamed("source", f"{x}_source").join(sources, ["lang", f"{x}_source"]).select(
        *pair, (F.col("terms") * (value(*at) - value(0, 0))).alias("value")) for x, at in (("a", (F.col("n"), 0)), ("b", (0, F.col("n"))))]
    # Terms that the same sources hold equally often count together, and two sources meet once for both directions.
    alike = kept.where(F.size("held") > 1).groupBy("lang", "held").agg(F.count(F.lit(1)).alias("terms"))
    met = alike.select("lang", "terms", "held", F.posexplode("held").alias("place", "a")).select(
        "lang", "terms", "a", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("b"))
    cells = met.groupBy("lang", "a", "b").agg(F.sum("terms").alias("terms")).select("lang", "terms", F.inline(F.array(*[
        F.struct(F.col(f"{x}.source").alias("a_source"), F.col(f"{y}.source").alias("b_source"), F.col(f"{x}.n").alias("a_n"), F.col(f"{y}.n").alias("b_n"))
        for x, y in ("ab", "ba")])))
    a, b = F.col("a_n"), F.col("b_n")
    shared = cells.join(sources, pair).select(
        *pair, (F.col("terms") * (value(a, b) - value(a, 0) - value(0, b) + value(0, 0))).alias("value"))
    summed = none.unionAll(own[0]).unionAll(own[1]).unionAll(shared).groupBy(*pair).agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "a_source").orderBy(F.desc("value"), "b_source")
    return summed.select("lang", F.col("a_source").alias("source"), F.lit("pair").alias("part"), F.col("b_source").alias("item"), "value",
                         F.row_number().over(best).cast("int").alias("rank"))


def audit(docs: DataFrame, documents: int = DOCUMENTS, top: int = TOP, text: str = "text") -> DataFrame:
    """Both parts of the audit: lang, source, part ("pair" or "term"), item, value, rank.

    Null texts, langs and sources count as ''.  Repeated rows count as documents of their own.
    A source without terms still has its pairs; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP], F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kept = kept_terms(rows, documents, "_text").checkpoint()
    totals = with_totals(rows.select(*GROUP).distinct(), kept).checkpoint()
    return source_pairs(kept, totals).unionAll(typical_terms(kept, totals, top))


def audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit(text_table(spark, root, "documents"))
