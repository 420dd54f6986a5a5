-- Progress maps with keys that are not stored leaves removed, for the rows that change.
WITH roots AS (
  SELECT identifier AS courseid,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodes') = 'ARRAY' THEN CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[]) END, []) AS leaves
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
), rows AS (
  SELECT e.userid, e.courseid, e.batchid, e.contentstatus,
         map_from_entries(list_filter(map_entries(e.contentstatus), lambda x: list_contains(r.leaves, x.key))) AS pruned
  FROM user_enrolments e JOIN roots r ON r.courseid = e.courseid WHERE e.contentstatus IS NOT NULL
)
SELECT userid, courseid, batchid, pruned AS contentstatus, CAST(cardinality(contentstatus) - cardinality(pruned) AS INTEGER) AS removed
FROM rows WHERE cardinality(contentstatus) > cardinality(pruned)
