-- All model runs, newest first.
SELECT row_number() OVER (ORDER BY trained_at DESC, id DESC)::INTEGER AS position,
       id, trained_at, model_type, mae, rmse, notes
FROM model_runs
