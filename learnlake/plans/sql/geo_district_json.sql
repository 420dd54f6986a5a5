-- One compact JSON array of numbered district summaries per slug.
WITH ids AS (
  SELECT o.slug, o.id AS school_id, o.externalid, unnest(from_json(o.orglocation, '[{"id":"VARCHAR","type":"VARCHAR"}]')).id AS loc_id
  FROM organisations o
  WHERE o.status = 1 AND o.slug IS NOT NULL AND json_valid(o.orglocation) AND json_type(o.orglocation) = 'ARRAY'
), located AS (
  SELECT i.*, l.type AS loc_type, l.name AS loc_name FROM ids i JOIN locations l ON l.id = i.loc_id
), d AS (SELECT DISTINCT slug, school_id, externalid, loc_id AS district_id, loc_name AS district_name FROM located WHERE loc_type = 'district'),
b AS (SELECT DISTINCT school_id, loc_id AS block_id FROM located WHERE loc_type = 'block'),
per AS (
  SELECT d.slug, d.district_name, count(DISTINCT b.block_id) AS blocks, count(DISTINCT d.externalid) AS schools
  FROM d LEFT JOIN b ON b.school_id = d.school_id GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY slug ORDER BY district_name NULLS FIRST) AS idx FROM per
)
SELECT slug, to_json(list(struct_pack(index := CAST(idx AS INTEGER), districtName := district_name, blocks := blocks, schools := schools) ORDER BY idx))::VARCHAR AS summary
FROM numbered GROUP BY slug
