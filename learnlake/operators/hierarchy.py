"""Course trees.

A course tree is stored as one JSON document per course.  ``flatten_hierarchy`` walks it
to any depth with a recursive CTE: each step parses only the ``children`` texts of the
previous level, so no tree is ever materialised as a whole in one task beyond its own
row.  Ids can repeat inside a tree (one content under two units), so every node
occurrence is keyed by its position path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.functions.jsontext import is_json_object

NODE_SCHEMA = (
    "identifier string, contentType string, objectType string, primaryCategory string, "
    "mimeType string, visibility string, leafNodesCount int, leafNodes array<string>, "
    "children array<string>"
)

# Assessment contents: self-assessments, or question sets of these categories.
ASSESSMENT_CONTENT_TYPE = "SelfAssess"
ASSESSMENT_OBJECT_TYPE = "QuestionSet"
ASSESSMENT_CATEGORIES = ("Course Assessment", "Practice Question Set")

# A node counts as a course (for module progress) with these values, ignoring case.
COURSE_MIME_TYPE = "application/vnd.learn.content-collection"
COURSE_VISIBILITY = "Default"
COURSE_CONTENT_TYPE = "Course"

_WALK_SQL = """
WITH RECURSIVE walk AS (
  SELECT course_id, node, CAST(NULL AS STRING) AS parent_id, 0 AS depth, 1 AS position,
         array(node.identifier) AS path, array(1) AS position_path
  FROM (SELECT identifier AS course_id, from_json(hierarchy, '{schema}') AS node
        FROM {{trees}})
  UNION ALL
  SELECT course_id, node, parent_id, depth, position,
         concat(parent_path, array(node.identifier)), concat(parent_positions, array(position))
  FROM (SELECT w.course_id, from_json(c.child, '{schema}') AS node, w.node.identifier AS parent_id,
               w.depth + 1 AS depth, c.pos + 1 AS position,
               w.path AS parent_path, w.position_path AS parent_positions
        FROM walk w LATERAL VIEW posexplode(w.node.children) c AS pos, child)
)
SELECT course_id, position_path, path, node.identifier AS node_id, parent_id, depth, position,
       node.contentType AS content_type, node.objectType AS object_type,
       node.primaryCategory AS primary_category, node.mimeType AS mime_type,
       node.visibility AS visibility, node.leafNodesCount AS leaf_nodes_count,
       coalesce(size(node.children), 0) <= 0 AS is_leaf
FROM walk
""".format(schema=NODE_SCHEMA)


def flatten_hierarchy(spark: SparkSession, trees: DataFrame) -> DataFrame:
    """One row per node occurrence of every parseable tree in ``trees(identifier, hierarchy)``."""
    return spark.sql(_WALK_SQL, trees=trees.where(is_json_object("hierarchy")).select("identifier", "hierarchy"))


def course_roots(trees: DataFrame) -> DataFrame:
    """The root node of each parseable tree: stored leaves and count, and root attributes.

    Only the root object is parsed, so this is a narrow projection of the tree table.
    """
    root = F.from_json("hierarchy", NODE_SCHEMA)
    return (
        trees.where(is_json_object("hierarchy"))
        .select(F.col("identifier").alias("course_id"), root.alias("r"))
        .select(
            "course_id",
            F.col("r.leafNodes").alias("stored_leaf_nodes"),
            F.col("r.leafNodesCount").alias("stored_leaf_count"),
            F.col("r.mimeType").alias("mime_type"),
            F.col("r.visibility").alias("visibility"),
            F.col("r.contentType").alias("content_type"),
        )
    )


def is_assessment(content_type="content_type", object_type="object_type", primary_category="primary_category"):
    ct, ot, pc = F.col(content_type), F.col(object_type), F.col(primary_category)
    return F.coalesce(
        (ct == ASSESSMENT_CONTENT_TYPE) | ((ot == ASSESSMENT_OBJECT_TYPE) & pc.isin(*ASSESSMENT_CATEGORIES)),
        F.lit(False),
    )


def is_course_node(mime="mime_type", visibility="visibility", content_type="content_type"):
    return F.coalesce(
        (F.lower(F.col(mime)) == COURSE_MIME_TYPE.lower())
        & (F.lower(F.col(visibility)) == COURSE_VISIBILITY.lower())
        & (F.lower(F.col(content_type)) == COURSE_CONTENT_TYPE.lower()),
        F.lit(False),
    )


def assessment_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct assessment contents per course, with how many paths reach each."""
    return (
        nodes.where(is_assessment())
        .groupBy("course_id", "node_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("depth").alias("min_depth"))
    )


def course_leaves(spark: SparkSession, trees: DataFrame) -> DataFrame:
    """Stored leaf list and count per course against the leaves actually in the tree."""
    roots = course_roots(trees)
    actual = (
        flatten_hierarchy(spark, trees)
        .where((F.col("depth") >= 1) & F.col("is_leaf"))
        .groupBy("course_id")
        .agg(F.count_distinct("node_id").alias("actual_leaves"))
    )
    return (
        roots.join(actual, "course_id", "left")
        .select(
            "course_id",
            F.coalesce("stored_leaf_nodes", F.array().cast("array<string>")).alias("leaf_nodes"),
            F.coalesce("stored_leaf_count", F.lit(0)).alias("leaf_nodes_count"),
            F.coalesce("actual_leaves", F.lit(0)).cast("int").alias("actual_leaves"),
        )
        .withColumn("stale", F.col("leaf_nodes_count") != F.col("actual_leaves"))
    )
