import datetime as dt

from pyspark.sql import functions as F

from learnlake.functions import dates, text
from learnlake.functions.jsontext import first_location_id, location_entries, profile_types


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_time_forms(spark):
    rows = [("2024-12-14 19:07:20:000+0000",), ("2024-01-02",), ("",), ("garbage",), (None,)]
    got = one(spark, dates.parse_time("t"), "t string", rows)
    assert got == [dt.datetime(2024, 12, 14, 19, 7, 20), dt.datetime(2024, 1, 2), None, None, None]
    legacy_only = one(spark, dates.parse_legacy_time("t"), "t string", rows)
    assert legacy_only == [dt.datetime(2024, 12, 14, 19, 7, 20), None, None, None, None]


def test_local_date_crosses_midnight_at_1830_utc(spark):
    rows = [(dt.datetime(2024, 3, 1, 18, 29, 59),), (dt.datetime(2024, 3, 1, 18, 30, 0),)]
    got = one(spark, dates.local_date("ts", "+05:30"), "ts timestamp", rows)
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_batch_status_and_deadline(spark):
    today = F.lit(dt.date(2024, 6, 1))
    rows = [(dt.date(2024, 1, 1), dt.date(2024, 5, 31), 1), (dt.date(2024, 6, 1), None, 0),
            (dt.date(2024, 7, 1), None, 0), (None, None, 1)]
    got = one(spark, dates.batch_status("s", "e", "st", today), "s date, e date, st int", rows)
    assert got == [2, 1, 0, 1]
    deadlines = one(spark, dates.enrolment_deadline("g", "e"), "g date, e date",
                    [(None, dt.date(2030, 6, 30)), (dt.date(2030, 6, 30), None), (None, None)])
    assert deadlines == [dt.date(2030, 6, 29), dt.date(2030, 6, 30), None]


def test_display_json_matches_report_form(spark):
    df = spark.createDataFrame([([{"1": '{"text":"A=pi r^2"}'}],)], "r array<map<string,string>>")
    assert df.select(text.display_json("r")).first()[0] == "[{'1':'{'text':'A=pi r^2'}'}]"


def test_flags_and_text_rules(spark):
    df = spark.createDataFrame(
        [({"t": {"url": "x.SVG"}}, [], None, "a [b]"), (None, [{"identifier": "c"}], None, None), ({"t": {"url": "x.pdf"}}, None, [], "")],
        "tpl map<string,map<string,string>>, a array<map<string,string>>, b array<map<string,string>>, n string",
    )
    got = df.select(text.has_svg_template("tpl"), text.has_certificate("a", "b"), text.escape_brackets("n"), text.quote("n")).collect()
    assert [tuple(r) for r in got] == [(True, False, "a \\[b\\]", "'a [b]'"), (False, True, None, None), (False, False, "", "")]


def test_batch_status_labels(spark):
    got = one(spark, text.decode_batch_status("s"), "s int", [(0,), (1,), (2,), (7,), (None,)])
    assert got == ["Upcoming", "Ongoing", "Expired", "unknown", "unknown"]


def test_location_and_user_type_json(spark):
    rows = [('[{"id":"s1","type":"State"},{"id":"d1","type":"district"},{"id":"s2","type":"state"}]',
             '[{"type":"teacher","subType":"hm"},{"type":"other"},{"type":"teacher","subType":"crp"},{"type":""}]'),
            ('[{"id":', "not json"), (None, None), ('[{"id":"s1","type":"state"}] more', '[{"type":"teacher"}] more')]
    df = spark.createDataFrame(rows, "loc string, ut string")
    e = location_entries("loc")
    got = df.select(first_location_id(e, "state"), first_location_id(e, "district"),
                    profile_types("ut", "type"), profile_types("ut", "subType")).collect()
    assert [tuple(r) for r in got] == [("s1", "d1", "teacher,other", "hm,crp"), *[(None, None, "", "")] * 3]
