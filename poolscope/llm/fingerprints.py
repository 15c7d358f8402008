"""Document fingerprints: bottom-k sketches of word shingles, using only built-in Spark functions.

A sketch is the ascending array of the ``k`` smallest distinct 64-bit hashes of a set (Broder 1997;
Beyer et al., SIGMOD 2007). Sketches can be merged to obtain the sketch of a union. A sketch with
fewer than ``k`` hashes covers its entire set, and estimates between such sketches are exact;
otherwise their standard error is about ``1 / sqrt(k)`` or less.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.columns import as_column, let
from poolscope.llm.frames import id_range_bucket, drop_null_ids, quote_column_names
from poolscope.llm.text import WORD_PATTERN
from poolscope.runtime import literal_frame

SKETCH_SIZE = 128
SHINGLES_PER_PART = 8192
DOCUMENTS_PER_RANGE = 256


def build_sketch(
    text: Column | str,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    shingles_per_part: int = SHINGLES_PER_PART,
) -> Column:
    """Build the bottom-k sketch of all of a text's lower-cased shingles.

    Long texts are sketched in parts and merged, which bounds the size of each sort. A text with
    too few words forms a single shingle; a null text or one with no words yields an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def merge_part(acc: Column, part_start: Column) -> Column:
            starts = F.sequence(
                part_start, F.least(part_start + (shingles_per_part - 1), last_start)
            )
            hashes = F.transform(
                starts, lambda pos: F.xxhash64(F.slice(words, pos, shingle_words))
            )
            return merge_sketches(acc, hashes, k)

        empty_sketch = F.array().cast("array<bigint>")
        part_starts = F.sequence(F.lit(1), last_start, F.lit(shingles_per_part))
        return F.when(
            F.size(words) > 0, F.aggregate(part_starts, empty_sketch, merge_part)
        ).otherwise(empty_sketch)

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0), sketch_words
    )


def merge_sketches(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Return the sketch of the union of two sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def estimate_distinct_count(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of a set's cardinality from its k-th smallest hash."""
    fraction = (
        F.try_element_at(hashes, F.lit(k)).cast("double") + 2.0**63 + 1
    ) / 2.0**64
    return F.coalesce((k - 1) / fraction, F.size(hashes).cast("double"))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two sets; 1 if both are empty."""
    union_size = _count_in_common_range(F.array_union(left, right), left, right, k)
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(left, right)), union_size), F.lit(1.0)
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the set ``query`` that is in ``reference``; 1 if ``query`` is empty.

    The result is null if ``query`` is so much smaller that none of its hashes fall in the range
    covered by the ``reference`` sketch.
    """
    intersection_size = F.size(F.array_intersect(query, reference))
    containment = F.try_divide(
        intersection_size, _count_in_common_range(query, query, reference, k)
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(containment)


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the ``sketch`` and ``distinct_shingles`` columns, computed from ``text``.
    All rows are kept, regardless of id, and nothing is shuffled. Empty input yields empty output.
    See ``build_sketch`` for the handling of null and very long texts."""
    sketched = docs.withColumn("sketch", build_sketch("text", k, shingle_words))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_count("sketch", k)
    )


def merge_groups(
    sketched: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return a merged ``sketch`` and ``distinct_shingles`` per group, such as a source or a book.

    Null is a valid grouping key, and null sketches are treated as empty. For ``k`` up to Spark's
    window group limit (1,000), each task emits only the ``k`` smallest hashes per group,
    regardless of group size.
    """
    group_key = F.struct(*quote_column_names(keys)).alias("group")
    hashes = sketched.select(
        group_key, F.explode_outer("sketch").alias("hash")
    ).distinct()
    hash_window = Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    return (
        hashes.withColumn("rank", F.row_number().over(hash_window))
        .filter(F.col("rank") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select(
            "group.*",
            "sketch",
            estimate_distinct_count("sketch", k).alias("distinct_shingles"),
        )
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its ``fingerprint``, plus the ``next_text`` and
    ``next_sketch`` of the next document by descending id, wrapping around at the end.

    Null text is treated as empty, rows with a null id are dropped, and empty input yields empty
    output.
    """
    docs = drop_null_ids(docs).selectExpr("doc_id", "coalesce(text, '') AS text")
    range_window = Window.partitionBy("range").orderBy(F.desc("is_guest"), "doc_id")
    return (
        fingerprint(_partition_with_overlap(docs))
        .withColumn("next_text", F.lag("text").over(range_window))
        .withColumn("next_sketch", F.lag("sketch").over(range_window))
        .filter("NOT is_guest")
        .drop("range", "is_guest")
    )


def _partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id. Each range also gets a copy of the previous range's last
    document, flagged ``is_guest``; the first range wraps around to the last."""
    bucketed = docs.withColumn("home", id_range_bucket(docs, DOCUMENTS_PER_RANGE))
    # Safe to collect: one row per range, and ``id_range_bucket`` caps the number of ranges.
    range_max_ids = sorted(bucketed.groupBy("home").agg(F.max("doc_id")).collect())
    overlap_rows = [
        {"doc_id": range_max_ids[i - 1][1], "host": range_id}
        for i, (range_id, _) in enumerate(range_max_ids)
    ]
    overlap_df = F.broadcast(
        literal_frame(docs.sparkSession, overlap_rows, "doc_id: long, host: int")
    )
    return (
        bucketed.join(overlap_df, "doc_id", "left")
        .selectExpr("doc_id", "text", "posexplode(array(home, host)) AS (visit, range)")
        .filter("range IS NOT NULL")
        .selectExpr("doc_id", "text", "range", "visit = 1 AS is_guest")
        .repartition("range")
    )


def _count_in_common_range(
    hashes: Column | str, left: Column | str, right: Column | str, k: int
) -> Column:
    """Count the ``hashes`` in the hash range that both sketches fully cover."""
    kth_hashes = (F.try_element_at(sketch, F.lit(k)) for sketch in (left, right))
    return let(
        F.least(*kth_hashes, F.lit(2**63 - 1)),
        lambda threshold: F.size(
            F.filter(as_column(hashes), lambda value: value <= threshold)
        ),
    )
