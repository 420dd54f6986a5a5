-- Whole score percentages from the totals and from the 'score/max' text (ceiling, multiply first).
WITH parts AS (
  SELECT user_id, course_id, batch_id, content_id, attempt_id, total_score, total_max_score,
         CASE WHEN strpos(grand_total, '/') > 0 THEN TRY_CAST(trim(split_part(grand_total, '/', 1)) AS DOUBLE) END AS num,
         CASE WHEN strpos(grand_total, '/') > 0 THEN TRY_CAST(trim(substr(grand_total, strpos(grand_total, '/') + 1)) AS DOUBLE) END AS den
  FROM assessment_attempts
), pct AS (
  SELECT *,
    CASE WHEN total_score IS NOT NULL AND total_max_score > 0 THEN
      CAST(CASE WHEN abs(100 * total_score / total_max_score - round(100 * total_score / total_max_score)) < 1e-9
                THEN round(100 * total_score / total_max_score) ELSE ceil(100 * total_score / total_max_score) END AS BIGINT)::VARCHAR || '%'
    END AS pct_from_totals,
    CASE WHEN num IS NOT NULL AND den > 0 THEN
      CAST(CASE WHEN abs(100 * num / den - round(100 * num / den)) < 1e-9
                THEN round(100 * num / den) ELSE ceil(100 * num / den) END AS BIGINT)::VARCHAR || '%'
    END AS pct_from_text
  FROM parts
)
SELECT user_id, course_id, batch_id, content_id, attempt_id, pct_from_totals, pct_from_text,
       CASE WHEN pct_from_totals IS NOT NULL AND pct_from_text IS NOT NULL THEN pct_from_totals = pct_from_text END AS agree
FROM pct
