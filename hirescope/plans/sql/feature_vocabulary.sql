-- Ordered feature names: mentioned skills in binary order, then the country flags.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill, lower(trim(p.country)) AS country
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
names AS (SELECT DISTINCT skill AS name FROM mentions),
vocab AS (
  SELECT row_number() OVER (ORDER BY name COLLATE "binary")::INTEGER AS position, name FROM names
  UNION ALL SELECT (SELECT count(*) FROM names)::INTEGER + 1, 'country_gb'
  UNION ALL SELECT (SELECT count(*) FROM names)::INTEGER + 2, 'country_us')
SELECT position, name FROM vocab
