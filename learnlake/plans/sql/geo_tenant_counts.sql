-- Distinct schools, districts and blocks per slug in the school list.
WITH ids AS (
  SELECT o.slug, o.id AS school_id, unnest(from_json(o.orglocation, '[{"id":"VARCHAR","type":"VARCHAR"}]')).id AS loc_id
  FROM organisations o
  WHERE o.status = 1 AND o.slug IS NOT NULL AND json_valid(o.orglocation) AND json_type(o.orglocation) = 'ARRAY'
), located AS (
  SELECT i.*, l.type AS loc_type FROM ids i JOIN locations l ON l.id = i.loc_id
), d AS (SELECT DISTINCT slug, school_id, loc_id AS district_id FROM located WHERE loc_type = 'district'),
b AS (SELECT DISTINCT school_id, loc_id AS block_id FROM located WHERE loc_type = 'block')
SELECT d.slug, count(DISTINCT d.school_id) AS schools, count(DISTINCT d.district_id) AS districts, count(DISTINCT b.block_id) AS blocks
FROM d LEFT JOIN b ON b.school_id = d.school_id GROUP BY d.slug
