-- One row per user and board, keeping users without boards.
SELECT id AS userid, CAST(coalesce(i, 1) AS INTEGER) AS position, framework['board'][i] AS board,
       framework['id'][1] AS framework_id, framework['medium'] AS medium, framework['subject'] AS subject,
       framework['gradeLevel'] AS grade
FROM user_accounts
LEFT JOIN LATERAL (SELECT unnest(range(1, coalesce(len(framework['board']), 0) + 1)) AS i) r ON true
