-- Landed pages that cannot be loaded: unparseable bodies and bodies without a results array.
SELECT page_id, country, fetched_at,
       CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
            ELSE 'no_results' END AS reason
FROM result_pages
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR coalesce(json_type(body, '$.results'), 'NULL') <> 'ARRAY'
