import pytest
from learnlake.plans.enrolments import admit_within_quota

USERS = "id string, channel string, rootorgid string, status int, isdeleted boolean, createddate string"


def users(spark):
    return spark.createDataFrame(
        [("1", "tn01", "r", 1, False, "2024"), ("2", "tn01", None, 0, None, None), ("3", None, "r", 1, True, "2023")], USERS
    )


def test_quota_counts_earlier_batches_whether_admitted_or_not(spark):
    batches = spark.createDataFrame([("b1", "c1"), ("b2", "c1"), ("b3", "c1"), ("b4", "c2"), ("b5", "cx")], "batchid string, courseid string")
    enrol = spark.createDataFrame([("b1",)] * 3 + [("b2",)] * 5 + [("b3",)] + [("b4",)] * 9, "batchid string")
    catalog = spark.createDataFrame([("c1", "t1"), ("c2", "t1")], "identifier string, channel string")
    got = {r.batchid: (r.tenant, r.position, r.size, r.admitted)
           for r in admit_within_quota(batches, enrol, catalog, max_batches=3, max_size=8).collect()}
    assert got == {"b1": ("t1", 1, 3, True), "b2": ("t1", 2, 5, True), "b3": ("t1", 3, 1, False),
                   "b4": ("t1", 4, 9, False), "b5": ("", 1, 0, True)}


def test_positions_match_a_window_when_one_group_is_hot(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from learnlake.operators.prefix import ordered_positions

    rows = [("hot", f"b{i:04d}", i % 7) for i in range(600)] + [(f"t{i % 5}", f"b{i:04d}", 1) for i in range(50)]
    df = spark.createDataFrame(rows, "tenant string, batchid string, size int")
    got = ordered_positions(df, "tenant", ["batchid"], measures=["size"], partitions=9)
    w = Window.partitionBy("tenant").orderBy("batchid")
    want = df.withColumn("position", F.row_number().over(w)).withColumn(
        "earlier_size", F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    slices = got.where("tenant = 'hot'").count()
    assert slices == 600


def test_policy_prefers_the_request_level(spark):
    from learnlake.operators.consent import resolve_policy

    req = spark.createDataFrame([("r1", "t1", ""), ("r2", "t1", "TEXT_KEY"), ("r3", "t9", None)],
                                "request_id string, tenant_id string, security_level string")
    pol = spark.createDataFrame([("t1", "PLAIN_DATASET", ["email", "phone"])], "tenant_id string, security_level string, pii_fields array<string>")
    got = {r.request_id: (r.security_level, r.pii_fields) for r in resolve_policy(req, pol).collect()}
    assert got == {"r1": ("PLAIN_DATASET", ["email", "phone"]), "r2": ("TEXT_KEY", ["email", "phone"]), "r3": (None, None)}
