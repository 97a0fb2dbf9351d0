"""Each query with expected-result SQL returns the same rows as DuckDB running that
SQL over the same tables."""

import pytest

from compare import duckdb_views, same_rows
from firewatch.plans import frame_jobs, host_jobs, report_jobs, stream_jobs, threat_jobs
from firewatch.plans.expected_sql import ORACLE_SQL

JOBS = {}
for module in (threat_jobs, report_jobs, frame_jobs, stream_jobs, host_jobs):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize(
    "name",
    ["rule_hit_counts", "silver_quarantine", "landing_bad_records", "dominant_color", "landing_extra_keys",
     "streaming_silver_expect", "duplicate_events", "top_k_labels", "detect_labels_and_color", "expired_device_events"],
)
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    import os

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with odd rows")
    ok, msg = same_rows(JOBS[name](spark, folder), duckdb_views(folder), ORACLE_SQL[name])
    assert ok, msg
