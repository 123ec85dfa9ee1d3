"""Tests for load anomaly detection, using synthetic load logs with hand-computed expected flags."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from auditlake.quality.loads import ANOMALY_FLAGS, detect_load_anomalies
from tests.registers import make_df

LOAD_LOG_SCHEMA = "site_id long, batch_id string, source string, load_timestamp string, rows_received long, status string"


def make_load_series(gaps, sizes, site_id=None):
    """Build load log rows with the given row counts, separated by the given gaps in seconds."""
    timestamps = accumulate(
        (timedelta(seconds=gap) for gap in gaps), initial=datetime(2024, 3, 31, 1)
    )
    return [
        (site_id, f"b{i:02d}", "audits", timestamp.isoformat(), size, "SUCCESS")
        for i, (timestamp, size) in enumerate(zip(timestamps, sizes, strict=True))
    ]


def get_flagged_loads(spark, loads):
    rows = detect_load_anomalies(make_df(spark, LOAD_LOG_SCHEMA, loads)).collect()
    return sorted(
        (row.site_id, row.batch_id, *(flag for flag in ANOMALY_FLAGS if row[flag]))
        for row in rows
    )


def test_gap_or_size_exactly_at_threshold_is_not_flagged(spark):
    last_loads = [(150, 150), (50, 50), (150.000001, 151), (49.999999, 49), (100, 0)]
    loads = [
        load
        for site_id, (gap, size) in enumerate(last_loads)
        for load in make_load_series([100] * 5 + [gap], [100] * 6 + [size], site_id)
    ]
    assert get_flagged_loads(spark, loads * 2) == [
        (2, "b06", "is_late", "is_unusual_size"),
        (3, "b06", "is_repeated", "is_unusual_size"),
        (4, "b06", "is_empty"),
    ]


def test_baseline_requires_five_observations(spark):
    (load,) = detect_load_anomalies(
        make_df(
            spark,
            LOAD_LOG_SCHEMA,
            make_load_series([60, 60, 60, 60, 999], [10, 10, 10, 10, 99, 99]),
        )
    ).collect()
    assert (
        load.batch_id,
        load.gap_seconds,
        load.usual_gap_seconds,
        load.usual_rows,
    ) == ("b05", 999, None, 10)
    assert load.is_unusual_size and not load.is_late


@pytest.mark.parametrize(
    ("sizes", "usual"),
    [
        ([1000] * 8 + [1001] * 7, 1000),
        ([1000] * 20 + [1001] * 8, 1001),
        ([2**62, 2**62 + 2048] * 3, 2**62 + 1024),
    ],
)
def test_baseline_size_is_median_of_previous_fifteen_loads(spark, sizes, usual):
    (load,) = detect_load_anomalies(
        make_df(
            spark, LOAD_LOG_SCHEMA, make_load_series([60] * len(sizes), [*sizes, 0])
        )
    ).collect()
    assert (load.usual_rows, load.usual_gap_seconds) == (usual, 60)


def test_load_with_invalid_timestamp_can_only_be_flagged_empty(spark, configure):
    # In this time zone, daylight saving time starts partway through the series.
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    invalid_timestamps = [
        "n/a",
        "2024-03-31",
        "2024-02-30T00:00:00",
        "2024-03-31T24:00:00",
        "2024-03-31T09:00:01Z",
    ]
    loads = [
        (1, f"x{size}{n}", "audits", timestamp, size, "FAILED")
        for n, timestamp in enumerate(invalid_timestamps)
        for size in (0, 9)
    ]
    assert get_flagged_loads(
        spark, loads + make_load_series([600] * 20, [100] * 21, 1)
    ) == [(1, f"x0{n}", "is_empty") for n in range(5)]
