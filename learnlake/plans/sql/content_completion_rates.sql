-- Started and finished counts per course and stored leaf.
WITH leaves AS (
  SELECT DISTINCT identifier AS courseid, unnest(CAST(json_extract(hierarchy, '$.leafNodes') AS VARCHAR[])) AS content_id
  FROM content_hierarchy
  WHERE json_valid(hierarchy) AND json_type(hierarchy) = 'OBJECT' AND json_type(hierarchy, '$.leafNodes') = 'ARRAY'
), per_course AS (
  SELECT courseid, count(*) AS enrolments FROM user_enrolments GROUP BY courseid
)
SELECT l.courseid, l.content_id, p.enrolments,
       (SELECT count(*) FROM user_enrolments e WHERE e.courseid = l.courseid AND e.contentstatus[l.content_id] = 1) AS started,
       (SELECT count(*) FROM user_enrolments e WHERE e.courseid = l.courseid AND e.contentstatus[l.content_id] = 2) AS done,
       (SELECT count(*) FROM user_enrolments e WHERE e.courseid = l.courseid AND e.contentstatus[l.content_id] = 2) / p.enrolments AS done_share
FROM leaves l JOIN per_course p ON p.courseid = l.courseid
