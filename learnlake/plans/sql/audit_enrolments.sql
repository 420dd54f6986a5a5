-- Five data-quality counts over enrolments joined to their batches.
WITH roots AS (
  SELECT identifier AS courseid,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodes') = 'ARRAY' THEN CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[]) END, []) AS leaves,
         coalesce(CASE WHEN json_type(hierarchy, '$.leafNodesCount') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(hierarchy, '$.leafNodesCount') AS INTEGER) END, 0) AS n
  FROM content_hierarchy WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT'
), rows AS (
  SELECT e.*, coalesce(e.enrolled_date, try_strptime(NULLIF(trim(e.enrolleddate), ''), '%Y-%m-%d %H:%M:%S:%g%z')) AS t,
         coalesce(CAST(b.start_date AS DATE), CAST(try_strptime(NULLIF(trim(b.startdate), ''), '%Y-%m-%d') AS DATE)) AS start_day,
         coalesce(CAST(b.end_date AS DATE), CAST(try_strptime(NULLIF(trim(b.enddate), ''), '%Y-%m-%d') AS DATE)) AS end_day,
         r.leaves, r.n,
         map_from_entries(list_filter(map_entries(e.contentstatus), lambda x: list_contains(r.leaves, x.key))) AS pruned
  FROM user_enrolments e JOIN course_batches b ON b.batchid = e.batchid LEFT JOIN roots r ON r.courseid = e.courseid
)
SELECT count(*) FILTER (WHERE t IS NULL) AS no_enrolment_date,
       count(*) FILTER (WHERE completedon IS NULL) AS no_completion_date,
       count(*) FILTER (WHERE t < CAST(start_day AS TIMESTAMPTZ)) AS enrolled_before_start,
       count(*) FILTER (WHERE completedon > CAST(end_day + 1 AS TIMESTAMPTZ)) AS completed_after_end,
       count(*) FILTER (WHERE completedon IS NULL AND leaves IS NOT NULL AND cardinality(pruned) > 0
                        AND len(list_filter(map_values(pruned), lambda v: v = 2)) = n) AS done_without_date
FROM rows
