-- Skills most often mentioned in the same posting as Python.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id)
SELECT o.skill, count(*)::BIGINT AS co_occurrences
FROM mentions o
WHERE o.job_id IN (SELECT job_id FROM mentions WHERE skill = 'Python') AND o.skill <> 'Python'
GROUP BY o.skill ORDER BY co_occurrences DESC, o.skill COLLATE "binary" ASC LIMIT 8
