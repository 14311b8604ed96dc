-- Postings per observed (market, skill) over distinct links.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill, lower(trim(p.country)) AS country
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id)
SELECT country, skill, count(*)::BIGINT AS job_count
FROM mentions WHERE country IS NOT NULL
GROUP BY country, skill
