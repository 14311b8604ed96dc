"""Every named query of the library, for the command line and the test suite.

Each entry takes a session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from hirescope.plans import ask, demand, features, ingest, jobs, model, postings, quality, refresh

QUERIES = {
    "skill_mentions": demand.skill_mentions,
    "country_skill_counts": demand.country_skill_counts,
    "country_skill_pivot": demand.country_skill_pivot,
    "top_skills_per_country": demand.top_skills_per_country,
    "top_skills_per_country_pivot": demand.top_skills_per_country_pivot,
    "top_skills": demand.top_skills,
    "top_skills_in_country": demand.top_skills_in_country,
    "cooccurring_skills": demand.cooccurring_skills,
    "matching_jobs": demand.matching_jobs,
    "list_skills": demand.list_skills,
    "skill_matrix": demand.skill_matrix,
    "popular_skills": demand.popular_skills,
    "overview_counts": demand.overview_counts,
    "skill_correlation": demand.skill_correlation,
    "high_value_skills": demand.high_value_skills,
    "clean_posting_text": postings.clean_posting_text,
    "posting_fingerprints": postings.posting_fingerprints,
    "posting_skill_tags": postings.posting_skill_tags,
    "dedup_stats": postings.dedup_stats,
    "tag_coverage": postings.tag_coverage,
    "skill_share": postings.skill_share,
    "skill_demand_by_country": postings.skill_demand_by_country,
    "distinct_postings_approx": postings.distinct_postings_approx,
    "company_skill_demand": postings.company_skill_demand,
    "skill_trend_by_month": postings.skill_trend_by_month,
    "repost_history": postings.repost_history,
    "next_skill_to_learn": postings.next_skill_to_learn,
    "skill_salary_premium": postings.skill_salary_premium,
    "skill_combinations": postings.skill_combinations,
    "open_ads_by_day": postings.open_ads_by_day,
    "missing_pay_bias": postings.missing_pay_bias,
    "postings_by_country": quality.postings_by_country,
    "salary_coverage": quality.salary_coverage,
    "salary_coverage_by_company": quality.salary_coverage_by_company,
    "company_salary_transparency_trend": quality.company_salary_transparency_trend,
    "field_fill_rates": quality.field_fill_rates,
    "top_companies": quality.top_companies,
    "posting_salaries": quality.posting_salaries,
    "salary_summary": quality.salary_summary,
    "salary_histogram": quality.salary_histogram,
    "salary_skewness": quality.salary_skewness,
    "salary_quantiles_approx": quality.salary_quantiles_approx,
    "posting_age_profile": quality.posting_age_profile,
    "salary_anomalies": quality.salary_anomalies,
    "market_salary_by_title": quality.market_salary_by_title,
    "feature_vocabulary": features.feature_vocabulary,
    "training_matrix": features.training_matrix,
    "recent_postings": features.recent_postings,
    "drift_current_features": features.drift_current_features,
    "encode_requests": features.encode_requests,
    "split_train_test": features.split_train_test,
    "assign_folds": features.assign_folds,
    "query_tables_in_sql": ask.query_tables_in_sql,
    "regression_metrics": model.regression_metrics,
    "baseline_model": model.baseline_model,
    "cross_validate": model.cross_validate,
    "tune_model": model.tune_model,
    "estimate_missing_salaries": model.estimate_missing_salaries,
    "predict_salary_ranges": model.predict_salary_ranges,
    "feature_importance": model.feature_importance,
    "deduplicate_postings": jobs.deduplicate_postings,
    "upsert_skill_names": jobs.upsert_skill_names,
    "tag_and_link_skills": jobs.tag_and_link_skills,
    "export_training_set": jobs.export_training_set,
    "train_salary_model": jobs.train_salary_model,
    "predict_salaries": jobs.predict_salaries,
    "drift_check": jobs.drift_check,
    "retrain_if_drifted": jobs.retrain_if_drifted,
    "flatten_result_pages": ingest.flatten_result_pages,
    "rejected_result_pages": ingest.rejected_result_pages,
    "ingest_result_pages": ingest.ingest_result_pages,
    "refresh_skill_demand": refresh.refresh_skill_demand,
}
