-- Quota admission by batch-id order within each tenant.
WITH rows AS (
  SELECT coalesce(c.channel, '') AS tenant, b.batchid, b.courseid,
         (SELECT count(*) FROM user_enrolments e WHERE e.batchid = b.batchid) AS size
  FROM course_batches b LEFT JOIN content_catalog c ON c.identifier = b.courseid
), w AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tenant ORDER BY batchid, courseid) AS INTEGER) AS position,
         coalesce(sum(size) OVER (PARTITION BY tenant ORDER BY batchid, courseid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM rows
)
SELECT tenant, batchid, courseid, position, size, (position - 1 < 30 AND earlier < 100000) AS admitted FROM w
