-- Salary requests validated and matched to vocabulary skills in vocabulary order.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
names AS (
  SELECT DISTINCT s.name FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
vocab AS (SELECT list(name ORDER BY name COLLATE "binary") AS names FROM names),
req AS (
  SELECT request_id, lower(trim(country)) AS code,
         list_transform(coalesce(skills, []::VARCHAR[]),
           lambda x: lower(regexp_replace(x, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS wanted
  FROM salary_requests)
SELECT request_id, code AS country,
       list_filter(coalesce((SELECT names FROM vocab), []::VARCHAR[]), lambda v: list_contains(wanted, lower(v))) AS skills_matched,
       CASE WHEN coalesce(code IN ('gb', 'us'), false) THEN NULL ELSE 'unsupported country' END AS error
FROM req
