-- Distinct stored links joined to skill names and the posting's market.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills)
SELECT l.job_id, l.skill_id, s.name AS skill, lower(trim(p.country)) AS country
FROM links l
JOIN skills s ON s.id = l.skill_id
JOIN job_postings p ON p.id = l.job_id
