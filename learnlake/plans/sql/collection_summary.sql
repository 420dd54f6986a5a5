-- Enrolled, completed and certified learners per batch, course, state and district.
WITH geo AS (
  SELECT u.id AS userid,
         list_filter(from_json(u.profilelocation, '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: lower(x.type) = 'state')[1].id AS state_id,
         list_filter(from_json(u.profilelocation, '[{"id":"VARCHAR","type":"VARCHAR"}]'), lambda x: lower(x.type) = 'district')[1].id AS district_id
  FROM user_accounts u WHERE json_valid(u.profilelocation) AND json_type(u.profilelocation) = 'ARRAY'
), named AS (
  SELECT g.userid, s.name AS state, d.name AS district
  FROM geo g JOIN locations s ON s.id = g.state_id LEFT JOIN locations d ON d.id = g.district_id
), counted AS (
  SELECT e.*, n.state, n.district FROM user_enrolments e JOIN named n ON n.userid = e.userid
  WHERE e.active AND e.batchid IN (SELECT batchid FROM course_batches)
), agg AS (
  SELECT batchid, courseid, state, district, count(*) AS enrolled, count(*) FILTER (WHERE status = 2) AS completed,
         count(*) FILTER (WHERE coalesce(len(certificates), 0) > 0 OR coalesce(len(issued_certificates), 0) > 0) AS certified
  FROM counted GROUP BY ALL
)
SELECT 'batch-' || a.batchid AS batch_id, a.courseid, a.state, a.district, a.enrolled, a.completed, a.certified,
       c.name AS course_name, c.channel, b.name AS batch_name,
       coalesce(b.start_date, CAST(CAST(try_strptime(NULLIF(trim(b.startdate), ''), '%Y-%m-%d') AS DATE) AS TIMESTAMPTZ)) AS start_date,
       coalesce(b.end_date, CAST(CAST(try_strptime(NULLIF(trim(b.enddate), ''), '%Y-%m-%d') AS DATE) AS TIMESTAMPTZ)) AS end_date
FROM agg a LEFT JOIN content_catalog c ON c.identifier = a.courseid
LEFT JOIN course_batches b ON b.courseid = a.courseid AND b.batchid = a.batchid
