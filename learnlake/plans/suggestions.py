"""Courses that learners often take together, suggested to those who take some of them.

Learners who take the same courses get the same suggestions, so scores are computed once for each
distinct set of courses and then handed to its learners.  Slices of the sets meet slices of the
suggestible courses; each meeting adds up its scores in place and passes on only its best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlake.operators.prefix import ordered_positions
from learnlake.sources.tables import Tables

# About how many sets of courses, and pairs of close courses, meet in a task.
SETS, PAIRS = 100_000, 8_000_000
# Scores that a task holds at once.
CELLS = 4 << 20


def best_of_slice(k: int):
    """The ``k`` highest-scoring courses of a slice for each set of courses, as a function of both."""

    def best(close: pa.Table, sets: pa.Table) -> pa.Table:
        own, other, closeness = (close[c].to_numpy() for c in ("own", "other", "closeness"))
        order = np.argsort(own, kind="stable")
        own, closeness = own[order], closeness[order]
        others, other = np.unique(other[order], return_inverse=True)
        lists = sets["courses"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        taken, n = lists.flatten().to_numpy(), len(others)
        starts = np.append(0, ends)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0))]
        step = max(1, CELLS // max(n, 1))
        for first in range(0, len(lists) if n else 0, step):
            last = min(first + step, len(lists))
            courses = taken[starts[first]:starts[last]]
            row = np.repeat(np.arange(last - first), np.diff(starts[first:last + 1]))
            begin = np.searchsorted(own, courses)
            pairs = np.searchsorted(own, courses, "right") - begin
            at = np.repeat(begin - np.cumsum(pairs) + pairs, pairs) + np.arange(pairs.sum())
            scores = np.bincount(np.repeat(row, pairs) * n + other[at], closeness[at], (last - first) * n).reshape(-1, n)
            place = np.minimum(np.searchsorted(others, courses), n - 1)
            held = others[place] == courses
            scores[row[held], place[held]] = 0
            rounded = np.where(scores > 0, np.floor(scores * 1e6 + 0.5), -1)
            rows = np.arange(last - first)
            for _ in range(min(k, n)):
                # The first of equal ones, which has the smaller id.
                top = rounded.argmax(1)
                value = rounded[rows, top]
                good = value >= 0
                found.append((first + rows[good], others[top[good]], scores[rows[good], top[good]], value[good]))
                rounded[rows, top] = -1
        which, course, score, value = (np.concatenate(x) for x in zip(*found))
        return pa.table({"courses": lists.take(pa.array(which)).cast(pa.list_(pa.int32())), "other": pa.array(course, pa.int32()), "score": score, "rounded": value})

    return best


def suggest_courses(enrolments: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` live courses per learner, by how often they are taken together with the learner's own.

    Two courses are as close as the learners they share, over the geometric mean of their sizes.
    Equal scores, to six decimals, go to the smaller course id.
    """
    taken = enrolments.select("userid", "courseid").distinct()
    sizes = taken.where(F.col("courseid").isNotNull()).groupBy("courseid").agg(F.count(F.lit(1)).alias("n"))
    # Courses go by their number in the order of ids.
    numbered = ordered_positions(sizes.withColumn("all", F.lit(0)), "all", ["courseid"], position="number").select("courseid", "number", "n").checkpoint()
    live = catalog.where((F.col("contenttype") == "Course") & (F.col("status") == "Live")).select(F.col("identifier").alias("courseid"))
    suggestible = numbered.join(live, "courseid", "left_semi").select(F.col("number").alias("other"), F.col("n").alias("m"))
    sets = taken.join(numbered, "courseid").groupBy("userid").agg(F.array_sort(F.collect_set("number")).alias("courses"))
    groups = sets.groupBy("courses").agg(F.count(F.lit(1)).alias("learners")).checkpoint()
    # Pairs of courses within a set, counted for all its learners at once.
    pairs = groups.select("learners", F.explode("courses").alias("own"), "courses").select(
        "learners", "own", F.explode("courses").alias("other")).where(F.col("own") != F.col("other"))
    both = pairs.groupBy("own", "other").agg(F.sum("learners").alias("both"))
    close = both.join(suggestible, "other").join(numbered.select(F.col("number").alias("own"), "n"), "own").select(
        "own", "other", (F.col("both") / F.sqrt(F.col("n").cast("double") * F.col("m"))).alias("closeness")).checkpoint()

    set_slices, course_slices = 1 + groups.count() // SETS, 1 + close.count() // PAIRS
    meeting = ["set_slice", "course_slice"]
    every_set, every_course = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(c) for n, c in zip((set_slices, course_slices), meeting))
    near = close.select("*", every_set, F.pmod(F.hash("other"), F.lit(course_slices)).alias("course_slice"))
    asking = groups.select("courses", F.pmod(F.hash("courses"), F.lit(set_slices)).alias("set_slice"), every_course)
    scored = near.groupBy(*meeting).cogroup(asking.groupBy(*meeting)).applyInArrow(
        best_of_slice(k), "courses array<int>, other int, score double, rounded double")
    best = Window.partitionBy("courses").orderBy(F.desc("rounded"), "other")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = chosen.join(numbered.select(F.col("number").alias("other"), "courseid"), "other")
    return sets.join(named, "courses").select("userid", "rank", "courseid", "score")


def suggest_courses_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return suggest_courses(t.user_enrolments, t.content_catalog, k)
