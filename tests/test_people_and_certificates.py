"""Programme members, self-declarations and old certificates, on rows the tests build."""

import datetime as dt
import json
from learnlake.plans.certificates import migrate_certificates

KEY, SALT = "k" * 16, "s"  # made-up key and salt for the tests
USERS = ("id string, firstname string, lastname string, email string, phone string, rootorgid string, "
         "profilelocation string, profileusertypes string, framework map<string,array<string>>")


def test_certificate_migration_events_and_rejects(spark):
    reg = spark.createDataFrame([
        ("c1", False, dt.datetime(2021, 1, 2, 3, 4, 5), json.dumps({"badge": json.dumps({"name": "Course A", "criteria": {"narrative": "Gold"}})}),
         json.dumps({"batchId": "b1", "courseId": "do_1"}), json.dumps({"id": "u1", "name": "Ada"})),
        ("c2", True, dt.datetime(2021, 1, 2), "{}", json.dumps({"batchId": "b1", "courseId": "do_1"}), "{}"),
        ("c3", False, dt.datetime(2021, 1, 2), json.dumps({"badge": json.dumps({"name": "B", "criteria": {"narrative": "Silver"}})}),
         json.dumps({"batchId": "b1", "courseId": "do_1"}), json.dumps({"id": "u2"})),
    ], "id string, isrevoked boolean, createdat timestamp, data string, related string, recipient string")
    batches = spark.createDataFrame([("do_1", "b1", {"t": {"identifier": "t", "name": "gold", "url": "https://files.example.invalid/t.svg"}})],
                                    "courseid string, batchid string, cert_templates map<string,map<string,string>>")
    events, rejects = migrate_certificates(reg, batches)
    ev = [json.loads(r.value) for r in events.collect()]
    assert [(e["edata"]["replaces"], e["edata"]["learner"], e["edata"]["template"], e["edata"]["url"]) for e in ev] == [
        ("c1", "u1", "t", "https://files.example.invalid/t.svg")]
    assert [r.id for r in rejects.collect()] == ["c3"]
