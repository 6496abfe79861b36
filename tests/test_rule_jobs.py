import pytest

from skumap.plans import rule_jobs
from tests.conftest import assert_same_rows, data_dirs, duck

CASES = [
    (rule_jobs.rule_coverage, rule_jobs.RULE_COVERAGE_SQL),
    (rule_jobs.tagged_listings, rule_jobs.TAG_BY_RULES_SQL),
    (rule_jobs.tag_by_guide_rules, rule_jobs.TAG_BY_GUIDE_RULES_SQL),
    (rule_jobs.rule_preset_disagreement, rule_jobs.RULE_PRESET_DISAGREEMENT_SQL),
    (rule_jobs.tag_by_rule_table, rule_jobs.TAG_BY_RULE_TABLE_SQL),
    (rule_jobs.rule_table_coverage, rule_jobs.RULE_TABLE_COVERAGE_SQL),
    (rule_jobs.tag_by_upload_client, rule_jobs.TAG_BY_UPLOAD_CLIENT_SQL),
    (rule_jobs.unmapped_for_models, rule_jobs.UNMAPPED_FOR_MODELS_SQL),
    (rule_jobs.suggest_rules, rule_jobs.SUGGEST_RULES_SQL),
    (rule_jobs.store_run_results, rule_jobs.STORE_RUN_RESULTS_SQL),
    (rule_jobs.export_tagged_csv, rule_jobs.EXPORT_TAGGED_CSV_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    data_dir = data_dirs(data_root)[scale]
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql))
