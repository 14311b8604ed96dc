-- Drift summary of the newest gb/us postings against the unique-posting training baseline.
WITH cleaned AS (
  SELECT id, country, location, salary_min, salary_max, posted_date,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(title, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(company, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS company_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(description, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS description_clean
  FROM job_postings),
fingerprinted AS (
  SELECT *, md5(lower(title_clean) || '|||' || lower(company_clean) || '|||'
               || coalesce(lower(trim(country)), 'none') || '|||'
               || substring(lower(description_clean), 1, 200)) AS dedup_hash
  FROM cleaned),
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dedup_hash ORDER BY id) AS rn FROM fingerprinted)
  WHERE rn = 1),
links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill, lower(trim(p.country)) AS country
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
rows AS (
  SELECT id, lower(trim(country)) AS country,
         ln(1 + ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
                * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 ELSE 1.0 END) AS log_salary_usd
  FROM uniq
  WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL),
sets AS (SELECT job_id, list_sort(list(DISTINCT skill)) AS skills FROM mentions GROUP BY job_id),
matrix AS (
  SELECT r.id, r.country, r.log_salary_usd, coalesce(s.skills, []::VARCHAR[]) AS skills,
         (r.country = 'gb')::INTEGER AS country_gb, (r.country = 'us')::INTEGER AS country_us
  FROM rows r LEFT JOIN sets s ON s.job_id = r.id),
names AS (SELECT DISTINCT skill AS name FROM mentions),
vocab AS (
  SELECT row_number() OVER (ORDER BY name COLLATE "binary")::INTEGER AS position, name FROM names
  UNION ALL SELECT (SELECT count(*) FROM names)::INTEGER + 1, 'country_gb'
  UNION ALL SELECT (SELECT count(*) FROM names)::INTEGER + 2, 'country_us'),
recent AS (
  SELECT id, lower(trim(country)) AS country FROM job_postings
  WHERE lower(trim(country)) IN ('gb', 'us') ORDER BY id DESC LIMIT 500),
current AS (
  SELECT r.id, coalesce(s.skills, []::VARCHAR[]) AS skills,
         (r.country = 'gb')::INTEGER AS country_gb, (r.country = 'us')::INTEGER AS country_us
  FROM recent r LEFT JOIN sets s ON s.job_id = r.id),
base_rates AS (
  SELECT v.position, v.name AS feature,
         CASE WHEN v.name = 'country_gb' THEN (SELECT avg(country_gb) FROM matrix)
              WHEN v.name = 'country_us' THEN (SELECT avg(country_us) FROM matrix)
              ELSE (SELECT avg(list_contains(skills, v.name)::INTEGER) FROM matrix) END AS p,
         CASE WHEN v.name = 'country_gb' THEN (SELECT avg(country_gb) FROM current)
              WHEN v.name = 'country_us' THEN (SELECT avg(country_us) FROM current)
              ELSE (SELECT avg(list_contains(skills, v.name)::INTEGER) FROM current) END AS q
  FROM vocab v),
js AS (
  SELECT position, feature, p::DOUBLE AS baseline_rate, q::DOUBLE AS current_rate,
         sqrt(greatest(((CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
                      + (CASE WHEN 1 - p > 0 THEN (1 - p) * ln((1 - p) / (1 - (p + q) / 2)) ELSE 0 END)
                      + (CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END)
                      + (CASE WHEN 1 - q > 0 THEN (1 - q) * ln((1 - q) / (1 - (p + q) / 2)) ELSE 0 END)) / 2, 0)) AS score
  FROM base_rates)
SELECT (SELECT count(*) FROM matrix)::BIGINT AS reference_samples, (SELECT count(*) FROM current)::BIGINT AS current_samples,
       count(*)::INTEGER AS total_features, count(*) FILTER (WHERE score >= 0.1)::INTEGER AS features_drifted,
       round(100.0 * count(*) FILTER (WHERE score >= 0.1) / count(*), 2)::DOUBLE AS feature_drift_pct,
       coalesce(list(feature ORDER BY position) FILTER (WHERE score >= 0.1), []::VARCHAR[]) AS drifted_columns,
       false AS target_drift, (count(*) FILTER (WHERE score >= 0.1)::DOUBLE / count(*) >= 0.30) AS alert_triggered
FROM js
HAVING (SELECT count(*) FROM current) > 0
