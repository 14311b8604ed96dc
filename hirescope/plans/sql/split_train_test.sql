-- Seeded 80/20 split of the gb/us training rows by a hash of the id.
SELECT id, (('0x' || substring(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT % 100 < 20) AS is_test
FROM job_postings
WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL
