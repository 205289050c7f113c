"""Modelling-table jobs against their reference SQL, on the small and the odd tables."""

import os

import pytest

from tablelab.plans import snapshots as S
from tests.compare import assert_same_rows, run_sql

CASES = [
    (S.group_stats, S.GROUP_STATS_SQL), (S.conditional_distribution, S.CONDITIONAL_DISTRIBUTION_SQL),
    (S.crosstab, S.CROSSTAB_SQL), (S.math_transforms, S.MATH_TRANSFORMS_SQL),
    (S.interaction_terms, S.INTERACTION_TERMS_SQL), (S.missing_indicators, S.MISSING_INDICATORS_SQL),
    (S.class_distribution, S.CLASS_DISTRIBUTION_SQL), (S.standard_scale, S.STANDARD_SCALE_SQL),
    (S.robust_scale, S.ROBUST_SCALE_SQL), (S.impute_columns, S.IMPUTE_COLUMNS_SQL),
    (S.ordinal_encode, S.ORDINAL_ENCODE_SQL), (S.category_pair_stats, S.CATEGORY_PAIR_STATS_SQL),
    (S.target_encode, S.TARGET_ENCODE_SQL), (S.target_history, S.TARGET_HISTORY_SQL),
    (S.class_weights, S.CLASS_WEIGHTS_SQL), (S.validate_feature, S.VALIDATE_FEATURE_SQL),
    (S.mutual_information, S.MUTUAL_INFORMATION_SQL), (S.spend_target_stats, S.SPEND_TARGET_STATS_SQL),
    (S.bin_numeric, S.BIN_NUMERIC_SQL), (S.time_split, S.TIME_SPLIT_SQL), (S.fourier_terms, S.FOURIER_TERMS_SQL),
    (S.walk_forward_folds, S.WALK_FORWARD_FOLDS_SQL), (S.downsample_negatives, S.DOWNSAMPLE_NEGATIVES_SQL),
    (S.random_split, S.RANDOM_SPLIT_SQL), (S.kfold_assign, S.KFOLD_ASSIGN_SQL),
    (S.leakage_scan, S.LEAKAGE_SCAN_SQL), (S.stratified_split, S.STRATIFIED_SPLIT_SQL),
    (S.group_split, S.GROUP_SPLIT_SQL), (S.group_kfold, S.GROUP_KFOLD_SQL),
    (S.latency_probe_sample, S.LATENCY_PROBE_SAMPLE_SQL), (S.cast_columns, S.CAST_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    cols, rows = run_sql(d, sql)
    assert_same_rows(job(spark, d), cols, rows)
