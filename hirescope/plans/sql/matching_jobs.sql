-- Ten newest us postings mentioning Python or AWS.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
wanted AS (
  SELECT l.job_id FROM links l JOIN skills s ON s.id = l.skill_id
  WHERE s.name IN ('Python', 'AWS'))
SELECT p.id, p.title, p.company, p.location,
       CAST(p.salary_min AS VARCHAR) || ' - ' || CAST(p.salary_max AS VARCHAR) AS salary_range,
       p.description
FROM job_postings p
WHERE lower(trim(p.country)) = 'us' AND p.id IN (SELECT job_id FROM wanted)
ORDER BY p.id DESC LIMIT 10
