-- Twelve most mentioned skills per market, ties by name.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill, lower(trim(p.country)) AS country
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
counts AS (
  SELECT country, skill, count(*) AS job_count FROM mentions
  WHERE country IS NOT NULL GROUP BY country, skill),
ranked AS (
  SELECT country, row_number() OVER (PARTITION BY country ORDER BY job_count DESC, skill COLLATE "binary" ASC) AS rank,
         skill, job_count FROM counts)
SELECT country, rank::INTEGER AS rank, skill, job_count::BIGINT AS job_count FROM ranked WHERE rank <= 12
