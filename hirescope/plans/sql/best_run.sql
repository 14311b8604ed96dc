-- Lowest-RMSE run, newest on ties, with the number of runs.
SELECT id, trained_at, model_type, mae, rmse, (SELECT count(*) FROM model_runs)::BIGINT AS run_count
FROM model_runs WHERE rmse IS NOT NULL
ORDER BY rmse ASC, trained_at DESC, id DESC LIMIT 1
