"""Tests for loading, exporting and compacting the raw history."""

import gzip
import json
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from poolscope.analytics import queries as analytics
from poolscope.definitions import definition
from poolscope.functions.json_text import parse_json_columns
from poolscope.plans import queries
from poolscope.sources.schemas import ORCA_POSITIONS, RAW_TABLES
from poolscope.sources.tables import RawHistory, ParquetTableSource
from poolscope.venues import TIMESTAMP_COL
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.support.records import T1, orca_position, raydium_slot, raydium_ticks


def upload(landing_dir: Path, hour: int, body: str, entity: str = "position") -> str:
    object_key = f"orca/{entity}/Tok_2025-05-01_{hour}-00-00_{entity}s.json"
    (landing_dir / object_key).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / object_key).write_text(body)
    return object_key


def positions_body(*pubkeys: str) -> str:
    return json.dumps(
        [orca_position(pubkey, "p", T1, liquidity=2**128 - 1) for pubkey in pubkeys],
        indent=2,
    )


def test_compaction_deduplicates_rows(spark, rough_dir, tmp_path):
    compacted_dir = str(tmp_path / "first")
    recompacted_dir = str(tmp_path / "second")
    report = collect_sorted_tuples(
        queries.compact_raw_history(spark, rough_dir, compacted_dir)
    )
    expected = []
    for name, table in RAW_TABLES.items():
        distinct_df = parse_json_columns(
            ParquetTableSource(spark, rough_dir)[name].distinct(), table.schema
        )
        assert_same_rows(
            collect_dicts(RawHistory(spark, compacted_dir)[name]),
            collect_dicts(distinct_df),
        )
        snapshots = defaultdict(list)
        for row in read_table_rows(rough_dir, name):
            snapshots[datetime.fromisoformat(row[TIMESTAMP_COL])].append(repr(row))
        expected += [
            (name, time, len(rows), len(set(rows))) for time, rows in snapshots.items()
        ]
    assert report == sorted(expected)

    rerun_report = collect_sorted_tuples(
        queries.compact_raw_history(spark, compacted_dir, recompacted_dir)
    )
    assert rerun_report == [
        (name, time, rows_after, rows_after) for name, time, _, rows_after in report
    ]
    assert collect_sorted_tuples(
        analytics.snapshot_counts(spark, recompacted_dir)
    ) == collect_sorted_tuples(analytics.snapshot_counts(spark, rough_dir))
    with pytest.raises(ValueError, match="already holds"):
        queries.compact_raw_history(spark, rough_dir, compacted_dir)
