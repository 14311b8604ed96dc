-- Errors of the training-mean predictor on the hashed 20% test split.
WITH rows AS (
  SELECT id, ln(1 + ((salary_min + salary_max) / 2)::DECIMAL(13,3)::DOUBLE
                * CASE lower(trim(country)) WHEN 'gb' THEN 1.27 ELSE 1.0 END) AS y,
         (('0x' || substring(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT % 100 < 20) AS is_test
  FROM job_postings
  WHERE lower(trim(country)) IN ('gb', 'us') AND salary_min IS NOT NULL AND salary_max IS NOT NULL),
pred AS (SELECT avg(y) AS yhat FROM rows WHERE NOT is_test),
test AS (SELECT y, (SELECT yhat FROM pred) AS yhat FROM rows WHERE is_test)
SELECT count(*)::BIGINT AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*))
            WHEN count(*) > 0 THEN 0.0 END AS r2,
       avg(abs((exp(y) - 1) - (exp(yhat) - 1))) AS raw_mae_usd
FROM test
