-- Per market: sets of skills that no further skill always accompanies, grown from the empty set one skill at a time.
WITH RECURSIVE cleaned AS (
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
named AS (SELECT skill, row_number() OVER (ORDER BY skill) - 1 AS place FROM (SELECT DISTINCT skill FROM skill_patterns)),
jobs AS (SELECT id, lower(trim(country)) AS country, matched_skills FROM tagged WHERE country IS NOT NULL),
sets AS (
  SELECT j.country, j.id, coalesce(sum(1::BIGINT << n.place::INT), 0)::BIGINT AS mask
  FROM jobs j LEFT JOIN named n ON list_contains(j.matched_skills, n.skill) GROUP BY ALL),
totals AS (SELECT country, count(*) AS total FROM sets GROUP BY country),
closed AS (
  SELECT country, bit_and(mask) AS held FROM sets GROUP BY country
  UNION
  SELECT c.country, bit_and(s.mask)
  FROM closed c JOIN totals t ON t.country = c.country JOIN sets s ON s.country = c.country AND s.mask & c.held = c.held
  JOIN named n ON (s.mask >> n.place::INT) & 1 = 1 AND (c.held >> n.place::INT) & 1 = 0
  GROUP BY c.country, c.held, n.place, t.total HAVING count(*) >= 10 AND count(*) * 100 >= t.total),
counted AS (
  SELECT c.country, c.held, t.total, count(*) AS job_count
  FROM closed c JOIN totals t USING (country) JOIN sets s ON s.country = c.country AND s.mask & c.held = c.held GROUP BY ALL),
shares AS (
  SELECT s.country, n.skill, n.place, count(*) / any_value(t.total) AS share
  FROM sets s JOIN totals t USING (country) JOIN named n ON (s.mask >> n.place::INT) & 1 = 1 GROUP BY ALL)
SELECT c.country, string_agg(h.skill, ' + ' ORDER BY h.skill) AS skills, count(*)::INT AS size, c.job_count,
       c.job_count / c.total / product(h.share) AS lift
FROM counted c JOIN shares h ON h.country = c.country AND (c.held >> h.place::INT) & 1 = 1
WHERE c.job_count >= 10 AND c.job_count * 100 >= c.total
GROUP BY c.country, c.held, c.job_count, c.total HAVING count(*) > 1
