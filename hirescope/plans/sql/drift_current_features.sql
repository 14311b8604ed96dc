-- The drift sample encoded against the mentioned-skill vocabulary.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill, lower(trim(p.country)) AS country
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
rows AS (
  SELECT id, lower(trim(country)) AS country,
         ln(1 + ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
                * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 ELSE 1.0 END) AS log_salary_usd
  FROM job_postings
  WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL),
sets AS (SELECT job_id, list_sort(list(DISTINCT skill)) AS skills FROM mentions GROUP BY job_id),
matrix AS (
  SELECT r.id, r.country, r.log_salary_usd, coalesce(s.skills, []::VARCHAR[]) AS skills,
         (r.country = 'gb')::INTEGER AS country_gb, (r.country = 'us')::INTEGER AS country_us
  FROM rows r LEFT JOIN sets s ON s.job_id = r.id),
recent AS (
  SELECT id, lower(trim(country)) AS country FROM job_postings
  WHERE lower(trim(country)) IN ('gb', 'us') ORDER BY id DESC LIMIT 500),
current AS (
  SELECT r.id, coalesce(s.skills, []::VARCHAR[]) AS skills,
         (r.country = 'gb')::INTEGER AS country_gb, (r.country = 'us')::INTEGER AS country_us
  FROM recent r LEFT JOIN sets s ON s.job_id = r.id)
SELECT * FROM current
