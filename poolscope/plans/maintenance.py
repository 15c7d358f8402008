"""Raw history maintenance: control totals, JSON export and compaction into a deduplicated copy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.json_text import extract_fields, parse_json_columns
from poolscope.functions.numbers import or_zero, parse_integer
from poolscope.functions.object_keys import snapshot_key
from poolscope.models.unified import POOL_FIELDS
from poolscope.operators.snapshots import snapshot_time
from poolscope.operators.ticks import SLOT_FIELDS, unnest_tick_slots
from poolscope.plans.load import LEDGER, LOADED_RUNS, add_raw_rows, commit_raw_rows
from poolscope.runtime import in_parallel, union_all
from poolscope.sources.landing import Landing
from poolscope.sources.schemas import POOL_TABLES, RAW_TABLES, TICK_TABLES, RawTable
from poolscope.sources.tables import (
    ARRIVAL_LOG,
    SOURCE_KEY_COL,
    RawHistory,
    TableSource,
)
from poolscope.venues import TIMESTAMP_COL


def pool_totals(spark: SparkSession, raw: TableSource) -> DataFrame:
    """Count rows and sum parseable liquidity (gross for ticks) per raw table, snapshot and pool."""

    def extract_amounts(table: RawTable) -> DataFrame:
        df = raw[table.name]
        paths = {"pool": table.pool_path, TIMESTAMP_COL: TIMESTAMP_COL}
        if table in POOL_TABLES.values():
            paths["amount"] = POOL_FIELDS["liquidity"][table.venue].path
        elif table not in TICK_TABLES.values():
            paths["amount"] = "liquidity"
        flattened = extract_fields(df, table.schema, paths)
        dfs = [flattened.withColumns({TIMESTAMP_COL: snapshot_time(), "row": F.lit(1)})]
        if table in TICK_TABLES.values():
            gross_sql = f"slot.{SLOT_FIELDS[table.venue].gross} AS amount"
            slots = unnest_tick_slots(df, table.venue).selectExpr(
                "row_pool AS pool", TIMESTAMP_COL, gross_sql
            )
            dfs.append(slots.filter("amount != '0'"))
        return union_all(dfs).withColumn("raw_table", F.lit(table.name))

    return (
        union_all(in_parallel(spark, extract_amounts, RAW_TABLES.values()))
        .groupBy("raw_table", TIMESTAMP_COL, "pool")
        .agg(
            F.count("row").alias("row_count"),
            or_zero(F.sum(parse_integer("amount"))).alias("liquidity"),
        )
    )


def export_history(
    raw: TableSource, landing: Landing, token: str, compression: str | None = None
) -> DataFrame:
    """Export all raw rows to ``landing`` as runs of ``token``.

    Reads the export back and returns the row count per object key. ``tickArrays`` is written as a
    JSON string, so that even truncated JSON round-trips unchanged.
    """
    records = {
        table: parse_json_columns(raw[name], table.schema)
        for name, table in RAW_TABLES.items()
    }
    runs = landing.write(token, records, compression=compression)

    def read_back(table: RawTable) -> DataFrame:
        key = snapshot_key(table, F.col("token"), F.col("stamp")).alias("object_key")
        return landing.read(table, runs).select(
            key, F.lit(table.name).alias("raw_table")
        )

    exported = union_all(map(read_back, records))
    return exported.groupBy("object_key", "raw_table").agg(
        F.count("*").alias("row_count")
    )


def compact_history(raw: TableSource, target: RawHistory) -> DataFrame:
    """Deduplicate ``raw`` into the empty history ``target`` and return before and after row counts.

    All seven tables are committed atomically. Partial aggregation collapses duplicates before any
    shuffle. If ``raw`` is itself a history, its ledger and arrival log are copied too, and each row
    keeps its lowest source file key, so incremental loads can continue against ``target``.
    """
    if target.next_number():
        raise ValueError(f"{target.root} already holds a history")
    is_history = isinstance(raw, RawHistory)

    def compact_table(table: RawTable) -> None:
        if is_history:
            df = raw.with_lineage(table.name)
        else:
            df = raw[table.name].withColumn(SOURCE_KEY_COL, F.lit(None).cast("string"))
        deduplicated = df.groupBy(table.schema.names).agg(
            F.min(SOURCE_KEY_COL).alias(SOURCE_KEY_COL)
        )
        add_raw_rows(version, table.name, deduplicated, sized_as=df)

    version = target.begin()
    logs = [LEDGER, LOADED_RUNS, ARRIVAL_LOG] if is_history else []
    copy_logs = [partial(log.add, version, log.read(raw)) for log in logs]
    in_parallel(target.spark, compact_table, RAW_TABLES.values())
    commit_raw_rows(version, *copy_logs)
    combined = union_all(
        dataset[name].selectExpr(
            f"'{name}' AS raw_table", TIMESTAMP_COL, f"{dataset is target} AS is_copy"
        )
        for name in RAW_TABLES
        for dataset in (raw, target)
    )
    return combined.groupBy("raw_table", snapshot_time()).agg(
        F.count_if(~F.col("is_copy")).alias("rows_before"),
        F.count_if("is_copy").alias("rows_after"),
    )
