-- Skills mentioned by at least ten postings.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id)
SELECT skill, count(*)::BIGINT AS job_count FROM mentions GROUP BY skill HAVING count(*) >= 10
