-- Median USD salary per market and normalised title (seniority words removed) over unique salaried postings.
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
s AS (
  SELECT lower(trim(country)) AS country,
         trim(regexp_replace(regexp_replace(lower(title_clean),
              '\b(?:senior|sr|junior|jr|lead|principal|staff|graduate|trainee|intern|head|chief|associate)\b\.?', ' ', 'g'),
              '\s+', ' ', 'g')) AS title,
         ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
           * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 WHEN 'us' THEN 1.0 WHEN 'in' THEN 0.012 ELSE 1.0 END AS usd
  FROM uniq WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND country IS NOT NULL)
SELECT country, title, count(*)::BIGINT AS postings, round(quantile_cont(usd, 0.5), 2) AS median_usd
FROM s GROUP BY country, title
