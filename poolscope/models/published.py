"""Read-only access to the published models, by name, from any later session."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from poolscope.models.catalog import MODELS, STAGING, STORED, ModelTables
from poolscope.models.refresh import MODEL_REPORT, SKIPPED
from poolscope.models.serving import publish_staging_views
from poolscope.operators.checks import profile_tables
from poolscope.runtime import literal_frame, in_parallel, union_all
from poolscope.sources.following import create_live_view
from poolscope.sources.store import Store
from poolscope.sources.tables import open_tables
from poolscope.venues import TIMESTAMP_COL

# A stored model's control total uses the first of these columns found in its schema.
_AMOUNT_COLUMNS = (
    "liquidity",
    "liquidity_gross",
    "active_liquidity",
    "token_a_amount",
    "token_a_balance",
)


def open_staging_views(spark: SparkSession, source: str) -> None:
    """Publish the seven staging views. Views over a stored history also reflect later loads."""
    publish_staging_views(ModelTables(open_tables(spark, source)))


def open_stored_models(spark: SparkSession, target: str) -> list[str]:
    """Publish the built models and model report at ``target`` as views and return their names.

    The views reflect later builds from any application. Queries read the latest completed build;
    a model skipped by that build resolves to its most recently built version.
    """
    store = Store(spark, target)
    committed_tables = store.last_commit().tables
    if MODEL_REPORT not in committed_tables:
        raise FileNotFoundError(f"no finished build under {target}")
    names = [name for name in (*STORED, MODEL_REPORT) if name in committed_tables]
    in_parallel(
        spark,
        lambda name: create_live_view(store, name, name, store.current(name).schema),
        names,
    )
    return names


def open_models(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Register every model as a SQL view and return the models and model report by name."""
    names = [*STAGING, *open_stored_models(spark, target)]
    open_staging_views(spark, source)
    return dict(zip(names, in_parallel(spark, spark.table, names)))


def staged_snapshots(spark: SparkSession) -> DataFrame:
    """Return the current row count per snapshot for each published staging view."""
    queries = (
        f"SELECT '{name}' AS model, {TIMESTAMP_COL} FROM {name}" for name in STAGING
    )
    view_dfs = in_parallel(spark, spark.sql, queries)
    return (
        union_all(view_dfs)
        .groupBy("model", TIMESTAMP_COL)
        .count()
        .withColumnRenamed("count", "row_count")
    )


def control_totals(spark: SparkSession, names: Collection[str]) -> DataFrame:
    """Return the ``row_count`` and control ``total`` of each stored ``model`` as currently
    published. The total is the sum of absolute values in the model's main amount column.
    """

    def compute_totals(name: str) -> DataFrame:
        df = spark.table(name)
        amount_col = next(column for column in _AMOUNT_COLUMNS if column in df.columns)
        return df.selectExpr(
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"sum(abs(double({amount_col}))) AS total",
        )

    empty_df = literal_frame(spark, [], "model string, row_count bigint, total double")
    return union_all([empty_df, *in_parallel(spark, compute_totals, names)])


def describe_models(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the null count of each model column, excluding models skipped by the last build."""
    models = {name: df for name, df in tables.items() if name in MODELS}
    report_df = (
        tables[MODEL_REPORT].filter(f"status != '{SKIPPED}'").select("model", "status")
    )
    column_metadata = [
        {
            "model": name,
            "column_name": column,
            "place": index,
            "is_view": name in STAGING,
        }
        for name, df in models.items()
        for index, column in enumerate(df.columns)
    ]
    profiles_df = profile_tables(
        models, {name: df.columns for name, df in models.items()}, {}
    )
    ddl = "model string, column_name string, place int, is_view boolean"
    return (
        literal_frame(report_df.sparkSession, column_metadata, ddl)
        .join(report_df, "model")
        .join(profiles_df.withColumnRenamed("table_name", "model"), "model")
        .selectExpr(
            "model",
            "column_name",
            "if(is_view, 'view', 'table') AS kind",
            "status",
            "row_count",
            "null_rows[place] AS null_rows",
        )
    )
