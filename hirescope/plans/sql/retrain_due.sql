-- Retrain when no report exists or the latest report alerts (NULL counts as false).
SELECT count(*)::BIGINT AS reports,
       (count(*) = 0 OR coalesce(arg_max(alert_triggered, (run_date, id)), false)) AS retrain
FROM drift_reports
