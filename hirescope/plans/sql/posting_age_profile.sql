-- Posting age at scrape time per market: median, maximum and share older than 30 days.
WITH r AS (
  SELECT lower(trim(country)) AS country,
         (CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) - posted_date) AS age_days
  FROM job_postings)
SELECT country, count(*)::BIGINT AS postings, count(*) FILTER (WHERE age_days IS NULL)::BIGINT AS undated,
       quantile_cont(age_days, 0.5)::DOUBLE AS median_age_days, max(age_days)::INTEGER AS max_age_days,
       round(count(*) FILTER (WHERE age_days > 30)::DOUBLE / nullif(count(age_days), 0), 4) AS late_share
FROM r GROUP BY country
