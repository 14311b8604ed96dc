-- Raw rows per market with share and display name.
SELECT lower(trim(country)) AS country,
       CASE lower(trim(country)) WHEN 'in' THEN 'India' WHEN 'gb' THEN 'United Kingdom'
            WHEN 'us' THEN 'United States' END AS country_name,
       count(*)::BIGINT AS postings,
       count(*)::DOUBLE / (SELECT count(*) FROM job_postings) AS share
FROM job_postings GROUP BY 1
