"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.llm.text import SLICE_BYTES, slice_batches
from poolscope.operators.graph import connected_components
from poolscope.operators.joins import join_summary
from poolscope.runtime import in_few_files, materialize

MAX_ID_RANGES = 1 << 16
ARROW_BATCH_BYTES = 6 << 20
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, purpose: str, bulky: bool = False) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files immediately.

    The output is written to a few files unless ``bulky`` is set, for tables that hold text or are
    expensive to compute. Few files mean few tasks in the final stage, so rebalance first if an
    expensive computation produces a small result.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df if bulky else in_few_files(df), purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``ARROW_BATCH_BYTES``, unless a limit is already set.

    By default a batch of texts can reach 64 MB, held both off-heap in the JVM and in Python.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, ARROW_BATCH_BYTES)


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and cast the column to long."""
    return docs.filter("doc_id IS NOT NULL").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Quote column names so they can be selected even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def safe_column_names(
    docs: DataFrame, kept: Sequence[str] = ("doc_id", "text")
) -> list[str]:
    """Return collision-free aliases for the columns of ``docs``, preserving those in ``kept``."""
    return [
        name if name in kept else f"other_{i}" for i, name in enumerate(docs.columns)
    ]


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as the empty string."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def deduplicate_by_id(docs: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text has the greatest SHA-256.

    Ties are broken by ``tiebreakers``, then by the other columns as JSON, so the result does not
    depend on input order.
    """
    rank_col = "_" * max(map(len, docs.columns)) + "rank"
    other_cols_json = F.to_json(
        F.struct(*quote_column_names(name for name in docs.columns if name != "text"))
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        text_digest().desc(), *tiebreakers, other_cols_json.desc()
    )
    ranked = drop_null_ids(docs).withColumn(rank_col, F.row_number().over(dedup_window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    init_task: Callable[[], Callable[..., Mapping]],
    added: str,
    dropped: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in the DDL schema ``added``, and remove the ``dropped`` columns.

    Each task calls ``init_task`` once to get a function that maps Arrow arrays of ``input_cols``
    to the new columns. That function receives about ``slice_bytes`` of ``text`` per call.
    """
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(added)
    if "text" in input_cols:
        df = df.withColumn("text", F.col("text").cast("string"))
    renamed_df = df.toDF(*safe_column_names(df, input_cols))
    passthrough_df = df.drop(*added_schema.names, *dropped)
    passthrough_fields = [
        field
        for name, field in zip(df.columns, renamed_df.schema)
        if name in passthrough_df.columns
    ]
    schema = StructType([*passthrough_fields, *added_schema])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = init_task()
        for batch in (
            slice_batches(batches, slice_bytes) if "text" in input_cols else batches
        ):
            computed = compute(*(batch[name] for name in input_cols))
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *map(computed.get, added_schema.names),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return renamed_df.mapInArrow(append_columns, schema).toDF(
        *passthrough_df.columns, *added_schema.names
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Map each duplicate's ``doc_id`` to ``first_id``, the smallest id with the same text.

    The document with that smallest id is not returned. Only digests are shuffled, and large groups
    of duplicates are partially aggregated before the shuffle.
    """
    digests = settle(
        drop_null_ids(docs)
        .select("doc_id", text_digest().alias("digest"))
        .groupBy("doc_id")
        .agg(F.max("digest").alias("digest")),
        "digests",
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_summary(digests, duplicate_groups, ["digest"]).filter(
        "doc_id != first_id"
    )
    return settle(duplicates.select("doc_id", "first_id"), "copies")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``component_id``, the smallest id in its component."""
    labels = settle(connected_components(edges.toDF("a", "b")), "labels")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    return join_summary(labels, component_ids, ["label"]).select("node", "component_id")


def id_range_bucket(docs: DataFrame, rows_per_range: int) -> Column:
    """Return a bucket index that splits ``docs`` into ascending ``doc_id`` ranges of similar size.

    The bounds are quantiles of the ids alone, capped at ``MAX_ID_RANGES``. Unlike
    ``repartitionByRange``, this does not recompute other columns and is stable across retries.
    """
    n_ranges = min(docs.count() // rows_per_range + 1, MAX_ID_RANGES)
    probabilities = F.lit(",".join(str(i / n_ranges) for i in range(1, n_ranges + 1)))
    probabilities = F.split(probabilities, ",").cast("array<double>")
    quantiles = docs.agg(
        F.percentile_approx("doc_id", probabilities, max(10_000, 4 * n_ranges))
    ).first()[0]
    bounds = sorted(set((quantiles or [])[:-1]))
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def bisect(bucket: Column, step: Column) -> Column:
        exceeds_bound = F.try_element_at(bounds_array, bucket + step) < F.col("doc_id")
        return F.when(exceeds_bound, bucket + step).otherwise(bucket)

    return F.aggregate(steps, F.lit(0), bisect)
