-- Batches of live courses with tenant slug and enrolment counts.
SELECT b.courseid, coalesce(c.name, 'unknown') AS course_name, b.batchid, coalesce(b.name, 'unknown') AS batch_name,
       CASE b.status WHEN 0 THEN 'Upcoming' WHEN 1 THEN 'Ongoing' WHEN 2 THEN 'Expired' ELSE 'unknown' END AS batch_status,
       coalesce(o.slug, 'unknown') AS tenant_slug,
       (SELECT count(*) FROM user_enrolments e WHERE e.courseid = b.courseid AND e.batchid = b.batchid) AS participants,
       (SELECT count(*) FROM user_enrolments e WHERE e.courseid = b.courseid AND e.batchid = b.batchid AND e.status = 2) AS completed
FROM course_batches b
JOIN content_catalog c ON c.identifier = b.courseid AND c.contenttype = 'Course' AND c.status = 'Live'
JOIN organisations o ON o.id = c.channel AND o.istenant
