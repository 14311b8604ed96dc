-- Pearson correlation of popular skills' flags over postings with any mention, from pair counts.
WITH links AS (SELECT DISTINCT job_id, skill_id FROM job_skills),
mentions AS (
  SELECT l.job_id, s.name AS skill
  FROM links l JOIN skills s ON s.id = l.skill_id JOIN job_postings p ON p.id = l.job_id),
total AS (SELECT count(DISTINCT job_id)::DOUBLE AS n FROM mentions),
popular AS (SELECT skill, count(*)::DOUBLE AS n_a FROM mentions GROUP BY skill HAVING count(*) >= 10),
pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, a.n_a, b.n_a AS n_b
  FROM popular a JOIN popular b ON a.skill COLLATE "binary" < b.skill COLLATE "binary"),
together AS (
  SELECT x.skill AS skill_a, y.skill AS skill_b, count(*)::DOUBLE AS n_ab
  FROM mentions x JOIN mentions y ON x.job_id = y.job_id AND x.skill COLLATE "binary" < y.skill COLLATE "binary"
  GROUP BY 1, 2)
SELECT p.skill_a, p.skill_b,
       CASE WHEN p.n_a * (t.n - p.n_a) * p.n_b * (t.n - p.n_b) > 0
            THEN (t.n * coalesce(g.n_ab, 0) - p.n_a * p.n_b) / sqrt(p.n_a * (t.n - p.n_a) * p.n_b * (t.n - p.n_b)) END AS corr
FROM pairs p CROSS JOIN total t
LEFT JOIN together g ON g.skill_a = p.skill_a AND g.skill_b = p.skill_b
