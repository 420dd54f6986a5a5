-- Self-assessment attempts whose non-null question count differs from the catalogue total.
SELECT a.user_id, a.course_id, a.batch_id, a.content_id, a.attempt_id,
       CAST(coalesce(len(list_filter(a.question, lambda q: q.id IS NOT NULL)), 0) AS INTEGER) AS question_count,
       c.totalquestions AS expected, c.totalquestions IS NULL AS rejected
FROM assessment_attempts a JOIN content_catalog c ON c.identifier = a.content_id AND c.contenttype = 'SelfAssess'
WHERE c.totalquestions IS NULL
   OR coalesce(len(list_filter(a.question, lambda q: q.id IS NOT NULL)), 0) <> c.totalquestions
