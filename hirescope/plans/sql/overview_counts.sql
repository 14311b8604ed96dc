-- Headline counts of postings, stored links, skills and model runs.
SELECT (SELECT count(*) FROM job_postings)::BIGINT AS total_rows,
       (SELECT count(*) FROM job_skills)::BIGINT AS total_mappings,
       (SELECT count(*) FROM skills)::BIGINT AS total_skills,
       (SELECT count(*) FROM model_runs)::BIGINT AS total_runs
