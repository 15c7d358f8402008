"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last return the columns of ``documents``.

Every stage returns empty output for empty input. Texts are never split or truncated: each is
processed in a single task, which needs up to 70 times the text's size in memory. Extra columns pass
through unchanged regardless of name, except that the last stage overwrites ``ids`` and
``n_tokens``. Deduplication by id picks the retained row by content, never by input order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm import bpe, jaccard, mixing, queries, suffixes
from poolscope.llm.chunks import vocabulary_path
from poolscope.llm.frames import safe_column_names, settle
from poolscope.llm.text import WORD_PATTERN


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``labels`` and keep the rows it classifies as clean.

    Null text is scored as empty text. If there are no usable labels, all rows are kept. Duplicate
    rows get the same result. See the module docstring for empty input, long texts and extra
    columns.
    """
    model = queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _unpack_extra_columns(
        model.score(_pack_extra_columns(docs), min_grade=queries.CLEAN).filter("kept"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts
    without words never match. Rows with a null id are dropped and the rest are deduplicated by id.
    See the module docstring for empty input, long texts and extra columns.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and update ``n_chars``.

    Documents that lose all their words are dropped; null or empty texts pass through unchanged.
    Rows are deduplicated by id. See the module docstring for empty input, long texts and extra
    columns.
    """
    deduped = suffixes.remove_duplicate_substrings(_pack_extra_columns(docs))
    deduped = deduped.filter(
        (F.size("spans") == 0) | F.col("kept_text").rlike(WORD_PATTERN)
    )
    result = _unpack_extra_columns(deduped.withColumn("text", F.col("kept_text")), docs)
    if "n_chars" not in docs.columns:
        return result
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return result.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and shuffle whole documents to approximate the target source weights.

    Each document appears at most twice. A null source is treated as its own source. Documents
    without words contribute nothing and are dropped. Input rows are deduplicated by id. See the
    module docstring for empty input, long texts and extra columns.
    """
    return mixing.mixed_documents(
        docs, queries.source_weights(), budget=queries.MIX_BUDGET_RATIO
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, replacing its text with ``ids`` and ``n_tokens``.

    Null text produces no token ids. Duplicate rows are preserved. See the module docstring for
    empty input, long texts and extra columns.
    """
    encoded = bpe.encode(docs, vocabulary_path(queries.RANKS))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_clean),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name, bulky=True)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except id and text to avoid collisions with operator output columns."""
    return docs.toDF(*safe_column_names(docs))


def _unpack_extra_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(safe_column_names(docs)).toDF(*docs.columns)
