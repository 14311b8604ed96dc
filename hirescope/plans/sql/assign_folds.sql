-- Five folds over the non-test training rows by a second hash of the id.
SELECT id, (('0x' || substring(md5('fold:42:' || id::VARCHAR), 1, 8))::UBIGINT % 5)::INTEGER AS fold
FROM job_postings
WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL
  AND NOT (('0x' || substring(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT % 100 < 20)
