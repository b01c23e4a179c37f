import pytest

from cinder.plans import churn, churn_sql
from tests.oracle import assert_same, duck

CASES = {
    "churn_ingest": (churn.churn_ingest, churn_sql.CHURN_INGEST),
    "churn_preview": (churn.churn_preview, churn_sql.CHURN_PREVIEW),
    "churn_profile": (churn.churn_profile, churn_sql.CHURN_PROFILE),
    "churn_label_codes": (churn.churn_label_codes, churn_sql.CHURN_LABEL_CODES),
    "churn_one_hot": (churn.churn_one_hot, churn_sql.CHURN_ONE_HOT),
    "churn_split": (churn.churn_split, churn_sql.CHURN_SPLIT),
    "churn_split_approx": (churn.churn_split_approx, churn_sql.CHURN_SPLIT_APPROX),
    "churn_folds": (churn.churn_folds, churn_sql.CHURN_FOLDS),
    "churn_standard_scale": (churn.churn_standard_scale, churn_sql.CHURN_STANDARD_SCALE),
    "churn_feature_matrix": (churn.churn_feature_matrix, churn_sql.CHURN_FEATURE_MATRIX),
    "churn_batches": (churn.churn_batches, churn_sql.CHURN_BATCHES),
    "churn_rule_threshold": (churn.churn_rule_threshold, churn_sql.CHURN_RULE_THRESHOLD),
    "churn_rule_confusion": (churn.churn_rule_confusion, churn_sql.CHURN_RULE_CONFUSION),
    "churn_rule_metrics": (churn.churn_rule_metrics, churn_sql.CHURN_RULE_METRICS),
    "churn_rule_fold_scores": (churn.churn_rule_fold_scores, churn_sql.CHURN_RULE_FOLD_SCORES),
    "churn_threshold_grid_search": (churn.churn_threshold_grid_search, churn_sql.CHURN_THRESHOLD_GRID_SEARCH),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_churn_job_matches_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
