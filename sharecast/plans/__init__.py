"""Whole jobs of (spark, tables_dir) that read the input tables and return a DataFrame.

panel_jobs (the share panel and totals), feature_jobs, report_jobs, quality_jobs,
scaling_jobs, model_jobs (comparison, attribution, forecast) and refresh_jobs
(load-driven refresh). Each module also holds SQL statements of its results.
"""
