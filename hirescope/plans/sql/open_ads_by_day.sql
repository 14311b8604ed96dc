-- Per market and day: ads (equal fingerprints) first seen, last seen and open, every day counted on its own.
WITH cleaned AS (
  SELECT id, country, scraped_at,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(title, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS title_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(company, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS company_clean,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(coalesce(description, ''), '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS description_clean
  FROM job_postings),
fingerprinted AS (
  SELECT *, md5(lower(title_clean) || '|||' || lower(company_clean) || '|||'
               || coalesce(lower(trim(country)), 'none') || '|||'
               || substring(lower(description_clean), 1, 200)) AS dedup_hash
  FROM cleaned),
ads AS (
  SELECT lower(trim(country)) AS country, min((scraped_at AT TIME ZONE 'UTC')::DATE) AS first_day,
         max((scraped_at AT TIME ZONE 'UTC')::DATE) AS last_day
  FROM fingerprinted WHERE country IS NOT NULL GROUP BY lower(trim(country)), dedup_hash),
days AS (
  SELECT country, unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day FROM ads GROUP BY country)
SELECT d.country, d.day, count(*) FILTER (WHERE a.first_day = d.day) AS appeared,
       count(*) FILTER (WHERE a.last_day = d.day) AS last_seen,
       count(*) FILTER (WHERE d.day BETWEEN a.first_day AND a.last_day) AS open_ads
FROM days d JOIN ads a USING (country) GROUP BY d.country, d.day
