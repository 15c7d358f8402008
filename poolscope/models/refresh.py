"""Build, validate and publish the models.

Staging models are published as views. The other models and three reports are fully rewritten as one
``Store`` version, which atomically replaces the previous tables on commit.

Raw tables and views are validated from their summaries. Stored models are validated from row and
null counts collected during the write. Only the key columns of four marts are re-read, to detect
duplicates.
"""

import logging
from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from poolscope.functions.json_text import parse_json_columns
from poolscope.models import orca, raydium
from poolscope.models.catalog import (
    INTERMEDIATE,
    MARTS,
    MODELS,
    STAGING,
    STORED,
    ModelTables,
)
from poolscope.models.integer_text import classify_fields, too_wide_slots
from poolscope.models.rules import NOT_NULL, UNIQUE
from poolscope.models.serving import publish_staging_views, register_tables
from poolscope.models.summaries import SummarizedTables
from poolscope.operators.checks import (
    TableProfile,
    profile_tables,
    profile_while_writing,
)
from poolscope.runtime import (
    literal_frame,
    in_parallel,
    run_steps_in_parallel,
    union_all,
)
from poolscope.sources.schemas import RAW_TABLES, TICK_TABLES
from poolscope.sources.store import Store, Transaction
from poolscope.sources.tables import RawHistory, TableSource
from poolscope.venues import ORCA

log = logging.getLogger(__name__)

MODEL_REPORT = "model_report"
CHECK_REPORT = "check_report"
OVERSIZE_REPORT = "oversize_report"
# Extends the model report with the raw tables and the number of checks run. Not stored.
TABLE_REPORT = "table_report"
TABLE_REPORT_DDL = """table_name string, status string, row_count bigint, checks int,
    failed_checks int"""

ALL_TABLES = (*RAW_TABLES, *MODELS)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_FAILURE_MESSAGE = (
    "%(table_name)s.%(column_name)s fails %(rule)s on %(failing_rows)d rows"
)


@dataclass(frozen=True)
class CheckResult:
    """Result of one data quality check. ``failing_rows`` is None if its table was skipped."""

    table_name: str
    column_name: str
    rule: str
    failing_rows: int | None

    @property
    def status(self) -> str:
        if self.failing_rows is None:
            return SKIPPED
        return FAILED if self.failing_rows else PASSED


@dataclass(frozen=True)
class TableResult:
    """Build result for one table. ``row_count`` is None if the table was skipped."""

    row_count: int | None
    checks: tuple[CheckResult, ...]

    @property
    def failed_checks(self) -> int | None:
        if self.row_count is None:
            return None
        return sum(check.status == FAILED for check in self.checks)

    @property
    def status(self) -> str:
        if self.row_count is None:
            return SKIPPED
        return FAILED if self.failed_checks else PASSED


def refresh_marts(
    raw: TableSource, store: Store, names: Collection[str] = ALL_TABLES
) -> DataFrame:
    """Rebuild and validate the selected tables in ``store``, and return the model report.

    A table that fails its own checks is still built. Its downstream tables are skipped, and
    ``store`` keeps serving their previous versions. The session catalog is updated after the build.
    """
    with store.writing() as version:
        tables = build_models(raw, version, names)
    register_tables(store, names)
    return tables[MODEL_REPORT]


def build_models(
    raw: TableSource,
    version: Transaction,
    names: Collection[str] = ALL_TABLES,
    stop_on_failure: bool = True,
    views: bool = True,
) -> TableSource:
    """Run the ``refresh_marts`` build in a transaction that the caller commits.

    Upstream models not listed in ``names`` are computed as needed but are neither stored nor
    validated. If ``stop_on_failure`` is False, failed checks are reported without skipping
    downstream models. If ``views`` is False, staging models are validated but not published.
    Returns the models and reports by name.
    """
    if unknown_names := set(names) - set(ALL_TABLES):
        raise ValueError(f"no such models: {sorted(unknown_names)}")
    builder = _ModelBuilder(_model_tables(raw, names), version, names, stop_on_failure)
    builder.check_sources()
    run_steps_in_parallel(
        version.store.spark, builder.store_models, *[builder.publish_views] * views
    )
    reports = _build_reports(
        version, {name: builder.outcome(name) for name in ALL_TABLES if name in names}
    )
    builder.tables[TABLE_REPORT] = reports.pop(TABLE_REPORT)
    builder.tables.update(version.write_all(reports))
    return builder.tables


def _model_tables(raw: TableSource, names: Collection[str]) -> ModelTables:
    if isinstance(raw, SummarizedTables):
        return raw
    if isinstance(raw, RawHistory):
        return SummarizedTables(raw, raw)
    return ModelTables(raw) if set(names) <= set(STORED) else SummarizedTables(raw)


class _ModelBuilder:
    """Writes and validates the models in ``names``, updating ``tables`` with the stored output."""

    def __init__(
        self,
        tables: ModelTables,
        version: Transaction,
        names: Collection[str],
        stop_on_failure: bool,
    ):
        self.tables = tables
        self.version = version
        self.spark = version.store.spark
        self.names = names
        self.stop_on_failure = stop_on_failure
        self.profiles: dict[str, TableProfile] = {}

    def outcome(self, name: str) -> TableResult:
        return _evaluate_table(
            name, None if self._is_blocked(name) else self.profiles[name]
        )

    def check_sources(self) -> None:
        if isinstance(self.tables, SummarizedTables):
            self.profiles |= self.tables.profiles()

    def publish_views(self) -> None:
        publish_staging_views(self.tables, self._due(STAGING))

    def store_models(self) -> None:
        with ExitStack() as cleanup_stack:
            intermediate_names = [name for name in INTERMEDIATE if name in self.names]
            oversize_dfs = in_parallel(
                self.spark,
                partial(self._store_intermediate, cleanup_stack),
                intermediate_names,
            )
            mart_names = self._due(MARTS)
            run_steps_in_parallel(
                self.spark,
                *(
                    partial(self._store_mart, name)
                    for name in mart_names
                    if name not in UNIQUE
                ),
                partial(
                    self._store_keyed_marts,
                    [name for name in mart_names if name in UNIQUE],
                ),
                partial(self._report_oversize, oversize_dfs),
            )

    def _is_blocked(self, name: str) -> bool:
        upstream = (
            MODELS[name].upstream if self.stop_on_failure and name in MODELS else ()
        )
        selected_upstream = (table for table in upstream if table in self.names)
        return any(self.outcome(table).status != PASSED for table in selected_upstream)

    def _due(self, layer: Collection[str]) -> list[str]:
        return [
            name for name in layer if name in self.names and not self._is_blocked(name)
        ]

    def _store(self, name: str, rows: DataFrame) -> None:
        write = partial(self.version.write, name)
        table_and_profile = profile_while_writing(rows, NOT_NULL.get(name, ()), write)
        self.tables[name], self.profiles[name] = table_and_profile

    def _store_intermediate(self, cleanup_stack: ExitStack, name: str) -> DataFrame:
        """Write the model unless blocked, and return well-formed integers that overflow to null."""
        table = RAW_TABLES[MODELS[name].inputs[0]]
        latest_df, *other_inputs = self.tables.inputs(name)
        if table not in TICK_TABLES.values():
            latest_df = parse_json_columns(latest_df, table.schema)
        # Cache the snapshot so it is parsed once for both the model and the oversize report.
        cleanup_stack.callback(latest_df.persist().unpersist)
        if not self._is_blocked(name):
            self._store(name, MODELS[name].build(latest_df, *other_inputs))
        if table in TICK_TABLES.values():
            return too_wide_slots(latest_df, table.venue)
        columns = (orca if table.venue == ORCA else raydium).POOL_COLUMNS
        integer_fields = [
            (field, column) for field, column in columns.items() if column.integer_type
        ]
        return (
            classify_fields(latest_df, table, integer_fields)
            .filter("verdict = 'too_wide'")
            .drop("verdict")
        )

    def _store_mart(self, name: str) -> None:
        df = self.tables[name]
        sort_cols = MODELS[name].stored_order
        self._store(name, df.orderBy(*sort_cols) if sort_cols else df)

    def _store_keyed_marts(self, names: list[str]) -> None:
        if not names:
            return
        in_parallel(self.spark, self._store_mart, names)
        profiles_df = profile_tables(
            {name: self.tables[name] for name in names}, {}, UNIQUE
        )
        for name, duplicate_count in profiles_df.select(
            "table_name", "extra_rows"
        ).collect():
            self.profiles[name] = self.profiles[name]._replace(
                extra_rows=duplicate_count
            )

    def _report_oversize(self, oversize_dfs: list[DataFrame]) -> None:
        if oversize_dfs:
            self.tables[OVERSIZE_REPORT] = self.version.write(
                OVERSIZE_REPORT, union_all(oversize_dfs)
            )


def _evaluate_table(name: str, profile: TableProfile | None) -> TableResult:
    """Evaluate a table's checks against its profile, which is None if the table was skipped."""
    checks = [
        CheckResult(name, column, "not_null", profile and profile.null_rows[index])
        for index, column in enumerate(NOT_NULL.get(name, ()))
    ]
    if name in UNIQUE:
        checks.append(
            CheckResult(name, UNIQUE[name], "unique", profile and profile.extra_rows)
        )
    return TableResult(profile and profile.row_count, tuple(checks))


def _build_reports(
    version: Transaction, results: dict[str, TableResult]
) -> dict[str, DataFrame]:
    table_rows = [
        {
            "table_name": name,
            "status": result.status,
            "row_count": result.row_count,
            "checks": sum(check.status != SKIPPED for check in result.checks),
            "failed_checks": result.failed_checks,
        }
        for name, result in results.items()
    ]
    check_rows = [
        {**asdict(check), "status": check.status}
        for result in results.values()
        for check in result.checks
    ]
    for check in check_rows:
        if check["status"] == FAILED:
            log.warning(_FAILURE_MESSAGE, check)
    spark = version.store.spark
    table_report = literal_frame(spark, table_rows, TABLE_REPORT_DDL)
    return {
        TABLE_REPORT: table_report,
        MODEL_REPORT: table_report.filter(
            table_report.table_name.isin(*MODELS)
        ).selectExpr("table_name AS model", "status", "row_count", "failed_checks"),
        CHECK_REPORT: literal_frame(
            spark,
            check_rows,
            "table_name string, column_name string, rule string, failing_rows bigint, "
            "status string",
        ),
    }
