"""Tests for raw history retention."""

from datetime import timedelta

import pytest
from poolscope.plans import queries
from tests.support.records import orca_pool, orca_position, orca_slot, orca_ticks

RETENTION_PERIOD = timedelta(hours=2)
OLD, OLDER, DAY_END = (
    f"2025-05-01 {time}" for time in ("21:00:00", "20:00:00", "23:59:59")
)
BEYOND, EDGE, LATEST = (
    f"2025-05-02 {time}" for time in ("02:59:59.999999", "03:00:00", "05:00:00")
)
TIMES = [OLDER, OLD, DAY_END, BEYOND, EDGE, LATEST]


def test_invalid_arguments_raise_without_writing_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.expire_raw_history(spark, str(tmp_path), horizon_hours=2)
    with pytest.raises(ValueError):
        queries.expire_raw_history(spark, str(tmp_path), horizon_hours=-1)
    assert not any(tmp_path.iterdir())
