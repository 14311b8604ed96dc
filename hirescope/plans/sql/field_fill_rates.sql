-- Non-NULL share of each posting field.
SELECT field, fill_rate FROM (
  SELECT 1 AS o, 'title' AS field, avg((title IS NOT NULL)::INT)::DOUBLE AS fill_rate FROM job_postings
  UNION ALL SELECT 2, 'company', avg((company IS NOT NULL)::INT)::DOUBLE FROM job_postings
  UNION ALL SELECT 3, 'location', avg((location IS NOT NULL)::INT)::DOUBLE FROM job_postings
  UNION ALL SELECT 4, 'salary_min', avg((salary_min IS NOT NULL)::INT)::DOUBLE FROM job_postings
  UNION ALL SELECT 5, 'salary_max', avg((salary_max IS NOT NULL)::INT)::DOUBLE FROM job_postings
  UNION ALL SELECT 6, 'description', avg((description IS NOT NULL)::INT)::DOUBLE FROM job_postings
  UNION ALL SELECT 7, 'posted_date', avg((posted_date IS NOT NULL)::INT)::DOUBLE FROM job_postings)
ORDER BY o
