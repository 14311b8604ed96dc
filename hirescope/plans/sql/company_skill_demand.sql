-- Five most demanded skills per company (case and accent variants merged) over unique postings.
WITH cleaned AS (
  SELECT id, country, company,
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
tagged AS (
  SELECT u.id, any_value(u.country) AS country, any_value(u.company) AS company,
         coalesce(list_sort(list(DISTINCT sp.skill) FILTER (WHERE sp.skill IS NOT NULL)), []) AS matched_skills
  FROM uniq u LEFT JOIN skill_patterns sp
    ON regexp_matches(u.title_clean || ' ' || u.description_clean, sp.pattern)
  GROUP BY u.id),
named AS (SELECT * FROM tagged WHERE company IS NOT NULL AND company <> ''),
spelling AS (SELECT company COLLATE NOCASE.NOACCENT AS ckey, min(company COLLATE "binary") AS company FROM named GROUP BY 1),
counts AS (
  SELECT company COLLATE NOCASE.NOACCENT AS ckey, skill, count(*) AS job_count
  FROM (SELECT company, unnest(matched_skills) AS skill FROM named) GROUP BY 1, 2),
ranked AS (
  SELECT ckey, row_number() OVER (PARTITION BY ckey ORDER BY job_count DESC, skill COLLATE "binary" ASC) AS rank,
         skill, job_count FROM counts)
SELECT s.company, r.rank::INTEGER AS rank, r.skill, r.job_count::BIGINT AS job_count
FROM ranked r JOIN spelling s ON s.ckey = r.ckey WHERE r.rank <= 5
