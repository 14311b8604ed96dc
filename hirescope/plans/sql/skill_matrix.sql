-- Sorted distinct skill names per posting with a mention.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id)
SELECT job_id, list_sort(list(DISTINCT skill)) AS skills FROM mentions GROUP BY job_id
