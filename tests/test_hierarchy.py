import json

from learnlake.operators import hierarchy as h
from learnlake.plans.courses import content_completion_rates, enrolment_completion

TREE = {
    "identifier": "c1", "contentType": "Course", "mimeType": "application/vnd.learn.content-collection",
    "visibility": "Default", "leafNodesCount": 3, "leafNodes": ["a", "b", "x"],
    "children": [
        {"identifier": "u1", "children": [{"identifier": "a", "contentType": "SelfAssess"}, {"identifier": "b"}]},
        {"identifier": "u2", "children": [{"identifier": "a", "contentType": "SelfAssess"},
                                          {"identifier": "q", "objectType": "QuestionSet", "primaryCategory": "Course Assessment",
                                           "children": [{"identifier": "deep"}]}]},
    ],
}


def trees(spark):
    rows = [("c1", json.dumps(TREE)), ("c2", '{"identifier": "c2", "children": [{"identifier"'), ("c3", None),
            ("c4", json.dumps({"identifier": "c4", "children": []}))]
    return spark.createDataFrame(rows, "identifier string, hierarchy string")


def test_flatten_keeps_every_path_and_depth(spark):
    nodes = h.flatten_hierarchy(spark, trees(spark)).collect()
    c1 = sorted((tuple(r.position_path), r.node_id, r.parent_id, r.depth, r.is_leaf) for r in nodes if r.course_id == "c1")
    assert c1 == [
        ((1,), "c1", None, 0, False), ((1, 1), "u1", "c1", 1, False), ((1, 1, 1), "a", "u1", 2, True),
        ((1, 1, 2), "b", "u1", 2, True), ((1, 2), "u2", "c1", 1, False), ((1, 2, 1), "a", "u2", 2, True),
        ((1, 2, 2), "q", "u2", 2, False), ((1, 2, 2, 1), "deep", "q", 3, True),
    ]
    assert {r.course_id for r in nodes} == {"c1", "c4"}
    deep = [r for r in nodes if r.node_id == "deep"][0]
    assert deep.path == ["c1", "u2", "q", "deep"]


def test_assessment_nodes_count_paths(spark):
    got = {(r.node_id, r.occurrences, r.min_depth) for r in h.assessment_nodes(h.flatten_hierarchy(spark, trees(spark))).collect()}
    assert got == {("a", 2, 2), ("q", 1, 2)}


def test_course_leaves_flags_stale_counts(spark):
    got = {r.course_id: (r.leaf_nodes_count, r.actual_leaves, r.stale) for r in h.course_leaves(spark, trees(spark)).collect()}
    assert got == {"c1": (3, 3, False), "c4": (0, 0, False)}


def test_completion_against_stored_leaf_count(spark):
    enr = spark.createDataFrame(
        [("u1", "c1", "b1", {"a": 2, "b": 2}), ("u2", "c1", "b1", None), ("u3", "c2", "b2", {"z": 2}),
         ("u4", "c9", "b9", {"z": 1})],
        "userid string, courseid string, batchid string, contentstatus map<string,int>",
    )
    got = {r.userid: (r.done, r.leaves, r.completion_pct) for r in enrolment_completion(enr, trees(spark)).collect()}
    assert got == {"u1": (2, 3, 67), "u2": (0, 3, 0), "u3": (1, 0, 100), "u4": (0, 0, 100)}


def test_content_completion_rates_ignore_non_leaves(spark):
    enr = spark.createDataFrame(
        [("u1", "c1", "b1", {"a": 2, "b": 1, "zz": 2}), ("u2", "c1", "b1", None), ("u3", "c1", "b2", {"a": 1})],
        "userid string, courseid string, batchid string, contentstatus map<string,int>",
    )
    got = {r.content_id: (r.enrolments, r.started, r.done) for r in content_completion_rates(enr, trees(spark)).collect()}
    assert got == {"a": (3, 1, 1), "b": (3, 1, 0), "x": (3, 0, 0)}


def test_walk_has_no_depth_limit(spark):
    node = {"identifier": "leaf"}
    for i in range(120):
        node = {"identifier": f"n{i}", "children": [node]}
    df = spark.createDataFrame([("deep", json.dumps(node))], "identifier string, hierarchy string")
    nodes = h.flatten_hierarchy(spark, df)
    assert nodes.agg({"depth": "max"}).first()[0] == 120
    assert nodes.count() == 121


def test_text_after_a_tree_makes_it_unreadable(spark):
    trees = spark.createDataFrame([("a", '{"identifier":"a","leafNodes":["x"]} junk'), ("b", '{"identifier":"b"}'), ("c", '{"identifier":"c"},{}')],
                                  "identifier string, hierarchy string")
    assert [r.course_id for r in h.flatten_hierarchy(spark, trees).collect()] == ["b"]
    assert [r.course_id for r in h.course_roots(trees).collect()] == ["b"]
