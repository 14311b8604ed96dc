-- The unique-postings table: lowest id per fingerprint with cleaned text.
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
  WHERE rn = 1)
SELECT id, country, title_clean, company_clean, location, salary_min, salary_max, description_clean, posted_date, dedup_hash FROM uniq
