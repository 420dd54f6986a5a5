"""Course suggestions against a plain count, whole and in small slices."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from learnlake.plans import suggestions


def plain_suggestions(enrolments, live, k):
    taken = defaultdict(set)
    for user, course in enrolments:
        taken[user].add(course)
    size = Counter(c for courses in taken.values() for c in courses)
    both = Counter((a, b) for courses in taken.values() for a in courses for b in courses if a != b)
    out = {}
    for user, own in taken.items():
        scores = {o: sum(both[d, o] / math.sqrt(size[d] * size[o]) for d in own) for o in live - own if any(both[d, o] for d in own)}
        for rank, course in enumerate(sorted(scores, key=lambda o: (-math.floor(scores[o] * 1e6 + 0.5), o))[:k], 1):
            out[user, rank] = course, pytest.approx(scores[course])
    return out


@pytest.mark.parametrize("small", [False, True])
def test_suggestions_equal_a_plain_count(spark, monkeypatch, small):
    if small:  # many slices of sets and courses meet, each a few sets at a time
        for name, value in {"SETS": 20, "PAIRS": 60, "CELLS": 30}.items():
            monkeypatch.setattr(suggestions, name, value)
    chance = random.Random(2)
    names = [f"c{i}" for i in range(18)] + ["É", "z"]
    rows = [(f"u{i}", c) for i in range(90) for c in chance.choices(names, k=chance.randrange(1, 6))] + [("alone", "only")]
    catalog = [(c, "Course", "Live") for c in names[3:]] + [("c0", "Course", "Draft"), ("c1", "Resource", "Live"), ("never taken", "Course", "Live")]
    found = suggestions.suggest_courses(spark.createDataFrame(rows + rows[:9] + [("u1", None)], "userid string, courseid string"),
                                        spark.createDataFrame(catalog, "identifier string, contenttype string, status string"), k=4)
    assert {(r.userid, r["rank"]): (r.courseid, r.score) for r in found.collect()} == plain_suggestions(rows, set(names[3:]), 4)


def test_a_slice_passes_on_only_its_best():
    own, other = np.divmod(np.arange(3600), 60)
    close = pa.table({"own": pa.array(own, pa.int32()), "other": pa.array(other, pa.int32()), "closeness": 1.0 + other})
    sets = pa.table({"courses": pa.array([[a, b] for a in range(60) for b in range(a)], pa.list_(pa.int32()))})
    assert len(suggestions.best_of_slice(5)(close, sets)) == 5 * len(sets)
