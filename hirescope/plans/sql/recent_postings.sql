-- The 500 newest gb/us postings by id.
SELECT id, lower(trim(country)) AS country FROM job_postings
WHERE lower(trim(country)) IN ('gb', 'us') ORDER BY id DESC LIMIT 500
