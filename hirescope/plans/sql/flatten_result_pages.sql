-- One row per object record of each readable result page.
WITH p AS (
  SELECT page_id, country, body FROM result_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'),
r AS (
  SELECT p.page_id, p.country, t.i - 1 AS pos, json_extract(p.body, '$.results[' || (t.i - 1) || ']') AS rec
  FROM p, range(1, json_array_length(p.body, '$.results')::BIGINT + 1) t(i))
SELECT page_id, pos::INTEGER AS pos, country,
       json_extract_string(rec, '$.id') AS api_id,
       json_extract_string(rec, '$.title') AS title,
       json_extract_string(rec, '$.company.display_name') AS company,
       json_extract_string(rec, '$.location.display_name') AS location,
       CASE WHEN json_type(rec, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN TRY_CAST(json_extract_string(rec, '$.salary_min') AS DECIMAL(12,2)) END AS salary_min,
       CASE WHEN json_type(rec, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN TRY_CAST(json_extract_string(rec, '$.salary_max') AS DECIMAL(12,2)) END AS salary_max,
       json_extract_string(rec, '$.description') AS description,
       CASE WHEN regexp_matches(substring(json_extract_string(rec, '$.created'), 1, 10), '^\d{4}-\d{2}-\d{2}$')
            THEN TRY_CAST(substring(json_extract_string(rec, '$.created'), 1, 10) AS DATE) END AS posted_date
FROM r WHERE json_type(rec) = 'OBJECT'
