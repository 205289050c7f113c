"""Score and prediction jobs against their reference SQL, on the small and the odd tables."""

import os

import pytest

from tablelab.plans import scoring
from tests.compare import assert_same_rows, run_sql

CASES = [
    (scoring.classification_metrics, scoring.CLASSIFICATION_METRICS_SQL),
    (scoring.segment_classification_metrics, scoring.SEGMENT_CLASSIFICATION_METRICS_SQL),
    (scoring.regression_metrics, scoring.REGRESSION_METRICS_SQL),
    (scoring.segment_regression_metrics, scoring.SEGMENT_REGRESSION_METRICS_SQL),
    (scoring.confusion_summary, scoring.CONFUSION_SUMMARY_SQL),
    (scoring.score_histogram, scoring.SCORE_HISTOGRAM_SQL),
    (scoring.classification_breakdown, scoring.CLASSIFICATION_BREAKDOWN_SQL),
    (scoring.regression_breakdown, scoring.REGRESSION_BREAKDOWN_SQL),
    (scoring.residual_stats, scoring.RESIDUAL_STATS_SQL),
    (scoring.residual_histogram, scoring.RESIDUAL_HISTOGRAM_SQL),
    (scoring.worst_errors, scoring.WORST_ERRORS_SQL),
    (scoring.hard_negatives, scoring.HARD_NEGATIVES_SQL),
    (scoring.calibration_deciles, scoring.CALIBRATION_DECILES_SQL),
    (scoring.tune_threshold, scoring.TUNE_THRESHOLD_SQL),
    (scoring.calibrate_scores, scoring.CALIBRATE_SCORES_SQL),
    (scoring.blend_predictions, scoring.BLEND_PREDICTIONS_SQL),
    (scoring.attach_segments, scoring.ATTACH_SEGMENTS_SQL),
    (scoring.confident_errors, scoring.CONFIDENT_ERRORS_SQL),
    (scoring.fold_stability, scoring.FOLD_STABILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    cols, rows = run_sql(d, sql)
    assert_same_rows(job(spark, d), cols, rows)
