-- Links of unique postings to dictionary skills, ids from the skills table after adding unseen names.
WITH cleaned AS (
  SELECT id, country,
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
  SELECT u.id, any_value(u.country) AS country,
         coalesce(list_sort(list(DISTINCT sp.skill) FILTER (WHERE sp.skill IS NOT NULL)), []) AS matched_skills
  FROM uniq u LEFT JOIN skill_patterns sp
    ON regexp_matches(u.title_clean || ' ' || u.description_clean, sp.pattern)
  GROUP BY u.id),
merged AS (
  SELECT id, name FROM skills
  UNION ALL
  SELECT ((SELECT coalesce(max(id), 0) FROM skills) + row_number() OVER (ORDER BY sp.position))::INTEGER, sp.skill
  FROM skill_patterns sp WHERE sp.skill NOT IN (SELECT name FROM skills)),
tags AS (SELECT id, unnest(matched_skills) AS skill FROM tagged)
SELECT t.id AS job_id, m.id::INTEGER AS skill_id, t.skill FROM tags t JOIN merged m ON m.name = t.skill
