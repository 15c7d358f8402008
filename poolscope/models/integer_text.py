"""Detect integer strings that the models would silently cast to null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.json_text import extract_fields
from poolscope.functions.numbers import INT64, WIDE_DECIMAL, parse_status_sql
from poolscope.models.staging import StagedColumn
from poolscope.operators.snapshots import snapshot_time
from poolscope.operators.ticks import SLOT_FIELDS, unnest_tick_slots
from poolscope.runtime import literal_frame, materialize, union_all
from poolscope.sources import schemas
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

BAD_VALUES = "bad_integer_text"
VALIDATION_STATUSES = ("valid", "missing", "malformed", "too_wide")

# Fields to validate in the non-tick tables, as (reported name, source column).
_CHECKED_FIELDS = {
    schemas.ORCA_POOLS: [
        ("amount", StagedColumn("token_vault_a_amount.amount", INT64)),
        ("amount", StagedColumn("token_vault_b_amount.amount", INT64)),
    ],
    schemas.RAYDIUM_POOLS: [
        ("balance", StagedColumn("tokenVault0.balance", INT64)),
        ("balance", StagedColumn("tokenVault1.balance", INT64)),
    ],
    schemas.ORCA_POSITIONS: [("liquidity", StagedColumn("liquidity", WIDE_DECIMAL))],
    schemas.RAYDIUM_PROTOCOL_POSITIONS: [
        ("liquidity", StagedColumn("liquidity", WIDE_DECIMAL))
    ],
    schemas.RAYDIUM_POSITIONS: [("liquidity", StagedColumn("liquidity", WIDE_DECIMAL))],
}


def classify_fields(
    df: DataFrame, table: schemas.RawTable, fields: Sequence[tuple[str, StagedColumn]]
) -> DataFrame:
    """Return one row per raw row and field, with its pool, snapshot, ``value`` and ``verdict``."""
    paths = {f"value_{index}": source.path for index, (_, source) in enumerate(fields)}
    flat_df = extract_fields(
        df,
        table.schema,
        {"pool": table.pool_path, TIMESTAMP_COL: TIMESTAMP_COL, **paths},
    )
    field_specs = [
        (name, column, source.integer_type)
        for (name, source), column in zip(fields, paths)
    ]
    return _classify(
        flat_df.withColumn(TIMESTAMP_COL, snapshot_time()), table, field_specs
    )


def classify_slots(ticks_raw: DataFrame, venue: str) -> DataFrame:
    """Classify the net and gross liquidity of every tick slot, including unused slots.

    The output schema matches ``classify_fields``.
    """
    field_names = [SLOT_FIELDS[venue].net, SLOT_FIELDS[venue].gross]
    flat_df = unnest_tick_slots(ticks_raw, venue).selectExpr(
        "pool",
        TIMESTAMP_COL,
        *(f"if(slot IS NULL, '0', slot.{name}) AS {name}" for name in field_names),
    )
    return _classify(
        flat_df,
        schemas.TICK_TABLES[venue],
        [(name, name, WIDE_DECIMAL) for name in field_names],
    )


def too_wide_slots(slots: DataFrame, venue: str) -> DataFrame:
    """Return the overflowing values that ``classify_slots`` would label ``too_wide``.

    ``slots`` is the output of ``operators.ticks.live_or_too_wide_slots``.
    """
    fields = SLOT_FIELDS[venue]
    table = schemas.TICK_TABLES[venue]
    unpivot_expr = f"stack(2, '{fields.net}', wide_net, '{fields.gross}', wide_gross) AS (field, value)"
    unpivoted_df = slots.selectExpr(
        f"'{table.name}' AS table_name", "pool", TIMESTAMP_COL, unpivot_expr
    )
    return unpivoted_df.filter("value IS NOT NULL")


def check_integer_text(raw: TableSource, store: Store) -> DataFrame:
    """Count values by table, field and status, and write invalid ones to ``bad_integer_text``.

    A single scan of the history produces both outputs: valid and missing values are aggregated per
    field, while malformed and overflowing values retain their pool and snapshot.
    """
    classified_df = union_all(
        [
            *(
                classify_fields(raw[table.name], table, fields)
                for table, fields in _CHECKED_FIELDS.items()
            ),
            *(
                classify_slots(raw[table.name], venue)
                for venue, table in schemas.TICK_TABLES.items()
            ),
        ]
    )
    is_invalid = F.col("verdict").isin("malformed", "too_wide")
    detail_cols = (
        F.when(is_invalid, F.col(name)).alias(name)
        for name in ("pool", TIMESTAMP_COL, "value")
    )
    counts_df = materialize(
        classified_df.groupBy("table_name", "field", "verdict", *detail_cols).agg(
            F.count("*").alias("occurrences")
        ),
        "integer-tally",
    )
    with store.writing() as transaction:
        transaction.write(BAD_VALUES, counts_df.filter(is_invalid))

    expected_fields = [
        (table, name) for table, fields in _CHECKED_FIELDS.items() for name, _ in fields
    ]
    for venue, table in schemas.TICK_TABLES.items():
        expected_fields += [
            (table, SLOT_FIELDS[venue].net),
            (table, SLOT_FIELDS[venue].gross),
        ]
    expected_fields_df = literal_frame(
        store.spark,
        [{"table_name": table.name, "field": name} for table, name in expected_fields],
        "table_name string, field string",
    )
    count_exprs = (
        F.expr(f"sum(if(verdict = '{status}', occurrences, 0))").alias(status)
        for status in VALIDATION_STATUSES
    )
    return (
        union_all([counts_df, expected_fields_df])
        .groupBy("table_name", "field")
        .agg(*count_exprs)
    )


def _classify(
    flat_df: DataFrame,
    table: schemas.RawTable,
    field_specs: Sequence[tuple[str, str, str]],
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {column}, '{dtype}'" for name, column, dtype in field_specs
    )
    dtypes = sorted({dtype for _, _, dtype in field_specs})
    when_clauses = " ".join(
        f"WHEN '{dtype}' THEN {parse_status_sql('value', dtype)}" for dtype in dtypes
    )
    unpivoted_df = flat_df.selectExpr(
        "pool",
        TIMESTAMP_COL,
        f"stack({len(field_specs)}, {stack_args}) AS (field, value, dtype)",
    )
    return unpivoted_df.selectExpr(
        f"'{table.name}' AS table_name",
        "* EXCEPT (dtype)",
        f"CASE dtype {when_clauses} END AS verdict",
    )
