import datetime as dt
import json
import os
import random
import tempfile

import pytest

from learnlake.plans.eventdays import event_day_counts
from learnlake.sources import eventlog

DAY = dt.datetime(2024, 3, 1, 12)


def event(mid, day, eid="ASSESS", user="u1"):
    ets = int((DAY + dt.timedelta(days=day)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"eid": eid, "mid": mid, "ets": ets, "actor": {"id": user, "type": "User"}})


def stored(spark, log, *span):
    return sorted((str(r.day), json.loads(r.line)["mid"]) for r in eventlog.read_days(spark, log, *span).collect())


@pytest.fixture()
def arrivals(spark):
    """Made-up lines in order of arrival: repeats far apart, late ones, invalid ones, and one with line breaks."""
    lines = [event("a", 0), event("b", 1), "no event", event("a", 0), event("c", 0, user=""), event("d", 2, "START"),
             event("b", 5), event("e", 0, user="u2").replace(", ", ",\n"), '{"eid":"X","mid":"f","ets":"5"}', event("g", 1), event("a", 0)]
    return [(line, DAY + dt.timedelta(hours=i)) for i, line in enumerate(lines)]


WANTED = [("2024-03-01", "a"), ("2024-03-01", "c"), ("2024-03-01", "e"), ("2024-03-02", "b"), ("2024-03-02", "g"), ("2024-03-03", "d")]


def test_cuts_and_repeats_of_deliveries_change_nothing(spark, arrivals):
    frame = lambda rows: spark.createDataFrame(rows, "line string, received_at timestamp")
    for cuts in ([], [3, 6, 7], [1]):
        log, edges = tempfile.mkdtemp(prefix="learnlake-test-") + "/log", [0, *cuts, len(arrivals)]
        parts = [(f"d{a}", frame(arrivals[a:b])) for a, b in zip(edges, edges[1:])]
        for name, part in parts + random.Random(1).sample(parts, len(parts)):
            eventlog.take_in(part, log, name)
        assert stored(spark, log) == WANTED
        assert eventlog.finished_deliveries(spark, log) == {name for name, _ in parts}
        refused = spark.read.parquet(f"{log}/refused").collect()
        assert sorted((r.line, r.received_at) for r in refused) == sorted([arrivals[2], arrivals[8]])


def test_only_the_asked_days_are_opened(spark, arrivals):
    log = tempfile.mkdtemp(prefix="learnlake-test-") + "/log"
    eventlog.take_in(spark.createDataFrame(arrivals, "line string, received_at timestamp"), log, "all")
    broken = f"{log}/events/day=2024-03-03/delivery=broken"
    os.makedirs(broken)
    with open(f"{broken}/part.txt.gz", "wb") as f:
        f.write(b"this is no archive, so reading it fails")
    assert stored(spark, log, None, dt.date(2024, 3, 2)) == WANTED[:5]
    assert stored(spark, log, dt.date(2024, 3, 2), dt.date(2024, 3, 2)) == WANTED[3:5]
    with pytest.raises(Exception, match="gzip|FAILED_READ_FILE"):
        stored(spark, log, dt.date(2024, 3, 3))


def test_counts_of_a_day(spark, arrivals):
    log = tempfile.mkdtemp(prefix="learnlake-test-") + "/log"
    eventlog.take_in(spark.createDataFrame(arrivals, "line string, received_at timestamp"), log, "all")
    got = {(str(r.day), r.eid): (r.events, r.learners, r.first_event) for r in event_day_counts(eventlog.read_days(spark, log)).collect()}
    assert got == {("2024-03-01", "ASSESS"): (3, 2, DAY), ("2024-03-02", "ASSESS"): (2, 1, DAY + dt.timedelta(days=1)),
                   ("2024-03-03", "START"): (1, 1, DAY + dt.timedelta(days=2))}
