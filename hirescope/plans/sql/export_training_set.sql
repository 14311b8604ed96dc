-- Training matrix over unique postings (lowest id per fingerprint).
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
  FROM rows r LEFT JOIN sets s ON s.job_id = r.id)
SELECT * FROM matrix
