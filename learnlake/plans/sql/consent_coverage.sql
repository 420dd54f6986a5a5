-- Consent decisions of the learners of consent-requiring courses.
WITH flags AS (
  SELECT user_id, object_id, coalesce(lower(status) = 'active', false) AS consented
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, object_id
                                     ORDER BY last_updated_on DESC NULLS LAST, consumer_id DESC) AS rn
        FROM user_consents) WHERE rn = 1
), learners AS (
  SELECT DISTINCT e.courseid, e.userid FROM user_enrolments e
  JOIN content_catalog c ON c.identifier = e.courseid AND c.contenttype = 'Course' AND c.userconsent = 'Yes'
)
SELECT l.courseid, count(*) AS learners, count(*) FILTER (WHERE f.consented) AS consented,
       count(*) FILTER (WHERE NOT f.consented) AS declined, count(*) FILTER (WHERE f.consented IS NULL) AS no_record
FROM learners l LEFT JOIN flags f ON f.user_id = l.userid AND f.object_id = l.courseid
GROUP BY l.courseid
