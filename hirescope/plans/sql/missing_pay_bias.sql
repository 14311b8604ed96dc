-- Chi-square test, per market, of stating pay against company and against title; the tail comes from the lower series.
WITH cleaned AS (
  SELECT id, country, salary_min,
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
valued AS (
  SELECT lower(trim(country)) AS country, 'company' AS factor, lower(company_clean) AS value, salary_min FROM uniq WHERE country IS NOT NULL
  UNION ALL
  SELECT lower(trim(country)), 'title', lower(title_clean), salary_min FROM uniq WHERE country IS NOT NULL),
counted AS (
  SELECT country, factor, value, count(*) AS n, count(salary_min) AS s,
         (sum(count(*)) OVER w)::BIGINT AS postings, (sum(count(salary_min)) OVER w)::BIGINT AS stated
  FROM valued GROUP BY country, factor, value WINDOW w AS (PARTITION BY country, factor)),
grouped AS (
  SELECT country, factor, postings, stated, sum(n) AS n, sum(s) AS s
  FROM counted
  GROUP BY country, factor, postings, stated,
           CASE WHEN n * stated >= 5 * postings AND n * (postings - stated) >= 5 * postings THEN value END),
cells AS (
  SELECT country, factor, postings, stated, s AS seen, n * stated / postings AS expected FROM grouped
  UNION ALL
  SELECT country, factor, postings, stated, n - s, n * (postings - stated) / postings FROM grouped),
tested AS (
  SELECT country, factor, postings, stated, count(*) // 2 AS groups,
         CASE WHEN count(*) > 2 THEN sum((seen - expected) * (seen - expected) / nullif(expected, 0)) END AS statistic
  FROM cells GROUP BY ALL)
SELECT country, factor, postings, stated, groups, statistic::DOUBLE AS statistic,
       CASE WHEN statistic > 0 THEN round(1 - (
         SELECT sum(exp(((groups - 1) / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma((groups - 1) / 2 + k + 1)))
         FROM range(2000) r(k)), 6) WHEN statistic = 0 THEN 1 END::DOUBLE AS p_value,
       sqrt(statistic / postings) AS strength
FROM tested
