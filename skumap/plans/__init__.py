"""Catalog jobs: each takes ``(spark, data_dir)``, reads the raw tables of that
folder and returns its result as a DataFrame.

Modules group the jobs by stage: ``listing_jobs`` (ingest, clean, check,
merge), ``rule_jobs`` (rule tagging and coverage), ``label_jobs`` (ground
truth and text features), ``model_jobs`` (classifier heads) and
``analysis_jobs`` (the market analysis of tagged exports). Each module also
holds DuckDB SQL constants stating what a job returns, used as independent
checks in the tests.
"""
