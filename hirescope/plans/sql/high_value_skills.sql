-- Fifteen skills with the highest mean USD salary over salaried postings stored as exactly gb or us.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
vals AS (
  SELECT s.name AS skill,
         CASE WHEN p.country = 'gb' THEN ((p.salary_min + p.salary_max) / 2)::DECIMAL(13,3) * 1.27::DECIMAL(3,2)
              ELSE ((p.salary_min + p.salary_max) / 2)::DECIMAL(13,3)::DECIMAL(17,5) END AS value
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id
  WHERE p.country IN ('gb', 'us') AND p.salary_min IS NOT NULL AND p.salary_max IS NOT NULL),
agg AS (SELECT skill, sum(value * 100000)::HUGEINT AS s5, count(*) AS n FROM vals GROUP BY skill),
rounded AS (
  SELECT skill, n, (((2 * s5 + n * 1000) // (2 * n * 1000))::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS avg_salary_usd
  FROM agg)
SELECT skill, avg_salary_usd, n::BIGINT AS sample_size FROM rounded WHERE n >= 10
ORDER BY avg_salary_usd DESC, skill COLLATE "binary" ASC LIMIT 15
