-- Ads posted more than once: number of postings, time span, and how stated pay moved by ascending id.
WITH cleaned AS (
  SELECT id, country, scraped_at, (salary_min + salary_max) / 2 AS pay,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(title, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(company, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS company_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(description, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS description_clean
  FROM job_postings),
fingerprinted AS (
  SELECT *, md5(lower(title_clean) || '|||' || lower(company_clean) || '|||'
               || coalesce(lower(trim(country)), 'none') || '|||'
               || substring(lower(description_clean), 1, 200)) AS dedup_hash
  FROM cleaned),
stated AS (
  SELECT dedup_hash, id, pay, lag(pay) OVER (PARTITION BY dedup_hash ORDER BY id) AS pay_before
  FROM fingerprinted WHERE pay IS NOT NULL),
pays AS (
  SELECT dedup_hash, arg_min(pay, id) AS first_pay, arg_max(pay, id) AS last_pay,
         count(*) FILTER (WHERE pay <> pay_before) AS pay_changes
  FROM stated GROUP BY dedup_hash),
ads AS (
  SELECT dedup_hash, count(*) AS postings, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
  FROM fingerprinted GROUP BY dedup_hash HAVING count(*) > 1)
SELECT dedup_hash, postings, first_seen, last_seen, first_pay::DECIMAL(14,3) AS first_pay, last_pay::DECIMAL(14,3) AS last_pay,
       coalesce(pay_changes, 0) AS pay_changes
FROM ads LEFT JOIN pays USING (dedup_hash)
