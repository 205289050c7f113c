"""Order-feed jobs against their reference SQL, on the small and the odd tables."""

import os

import pytest

from tablelab.plans import orders as O
from tablelab.plans import streams
from tests.compare import assert_same_rows, run_sql

CASES = [
    (O.top_skus, O.TOP_SKUS_SQL), (O.datetime_parts, O.DATETIME_PARTS_SQL),
    (O.group_relative, O.GROUP_RELATIVE_SQL), (O.time_position, O.TIME_POSITION_SQL),
    (O.order_sessions, O.ORDER_SESSIONS_SQL), (O.frequency_encode, O.FREQUENCY_ENCODE_SQL),
    (O.handle_outliers, O.HANDLE_OUTLIERS_SQL), (O.within_group_distribution, O.WITHIN_GROUP_DISTRIBUTION_SQL),
    (O.late_order_report, O.LATE_ORDER_REPORT_SQL), (O.calendar_covariates, O.CALENDAR_COVARIATES_SQL),
    (O.hierarchical_aggregates, O.HIERARCHICAL_AGGREGATES_SQL), (O.daily_order_panel, O.DAILY_ORDER_PANEL_SQL),
    (O.lag_features, O.LAG_FEATURES_SQL), (O.rolling_features, O.ROLLING_FEATURES_SQL),
    (O.horizon_targets, O.HORIZON_TARGETS_SQL), (O.remaining_order_days, O.REMAINING_ORDER_DAYS_SQL),
    (O.group_aggregates, O.GROUP_AGGREGATES_SQL), (O.time_group_split, O.TIME_GROUP_SPLIT_SQL),
    (O.covisitation, O.COVISITATION_SQL), (O.popular_recent_candidates, O.POPULAR_RECENT_CANDIDATES_SQL),
    (O.ranking_metrics, O.RANKING_METRICS_SQL), (O.ingest_order_feed, O.INGEST_ORDER_FEED_SQL),
    (streams.order_stream_daily, O.ORDER_STREAM_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    cols, rows = run_sql(d, sql)
    assert_same_rows(job(spark, d), cols, rows)
