-- Each retrain run with the latest drift report at or before it and its RMSE change.
WITH r AS (
  SELECT id, trained_at, model_type, rmse,
         CASE WHEN json_valid(notes) AND json_type(notes) = 'OBJECT' THEN json_extract_string(notes, '$.trigger') END AS trigger,
         lag(rmse) OVER (ORDER BY trained_at, id) AS previous_rmse
  FROM model_runs),
picked AS (SELECT * FROM r WHERE trigger IS NOT NULL OR coalesce(model_type LIKE '%retrain%', false)),
matched AS (
  SELECT p.*, (SELECT d.id FROM drift_reports d WHERE d.run_date <= p.trained_at
               ORDER BY d.run_date DESC, d.id DESC LIMIT 1) AS report_id
  FROM picked p)
SELECT m.id, m.trained_at, m.model_type, m.trigger, m.rmse, m.previous_rmse, m.rmse - m.previous_rmse AS rmse_change,
       m.report_id, d.run_date AS report_run_date, d.alert_triggered AS report_alert, d.feature_drift_pct AS report_drift_fraction
FROM matched m LEFT JOIN drift_reports d ON d.id = m.report_id
