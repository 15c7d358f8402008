"""Mix sources to target weights, producing shuffled shards with exact quotas.

A source's documents, shuffled and repeated as needed, form a stream of words. The stream is
truncated at the source's target and split into blocks. A binary tree over the output shards then
splits every source's block count between each node's children by a multivariate hypergeometric
draw. This matches the distribution of a global shuffle, but each shard can compute its own counts
by traversing the tree from the root, since the draw at a node depends only on the seed and the
node. The same traversal gives the number of blocks of each source used by preceding shards. The
shard takes the next ones from a keyed permutation of the source's blocks and shuffles them locally.

Sources stay in a DataFrame, so there can be any number of them. The draw distinguishes ``COLOURS``
categories (*colours*, as in the urn model). Sources are assigned colours round-robin, and blocks of
the same colour are permuted together.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.llm.arrays import repeat_group_ids, concat_ranges, mix64
from poolscope.llm.frames import (
    drop_null_ids,
    deduplicate_by_id,
    quote_column_names,
    settle,
    text_digest,
)
from poolscope.llm.text import WORD_PATTERN
from poolscope.operators.running import global_rank
from poolscope.runtime import literal_frame

COLOURS = 4096
DOCUMENTS_PER_BUCKET = 1024

type Weights = Mapping[str | None, float] | Column


class MixPlan(NamedTuple):
    """The document metadata and word ranges that make up a mix.

    ``documents``: ``doc_id``, ``size`` in words, ``source``, ``source_size`` and ``target``.

    ``pieces``: ranges of ``n_words`` words of ``doc_id``, starting at ``first_word``. Read them in
    order of ``shard``, ``position`` (of the block in its shard) and ``offset`` (within the block).
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2,
    whole_documents: bool = False,
    block_words: int = 2048,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``docs``, allocated by ``source``.

    ``weights`` maps sources to weights (default 0), or is an expression over ``source`` and
    ``source_no``, its 0-based rank in code point order with nulls last. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. Each source
    meets its target to the nearest word by truncating one document. With ``whole_documents``, no
    document is truncated or split across blocks, and a source may miss its target by half a
    document. The mix is deterministic for a given seed.

    Null is treated as a regular source. A text that is null or has no words has size 0 and is never
    sampled; a very long one is counted in full. Rows with a null id are dropped. For duplicate ids,
    the row with the greatest SHA-256 of its text is kept, with ties going to the greatest source.
    Other columns are ignored, and empty input gives empty output.
    """
    size = (
        F.nvl(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row = F.struct(text_digest(), F.col("source").cast("string").alias("source"), size)
    doc_sizes = drop_null_ids(docs).select("doc_id", row.alias("row")).groupBy("doc_id")
    doc_sizes = doc_sizes.agg(F.max("row").alias("row")).select(
        "doc_id", "row.source", "row.size"
    )
    doc_sizes = settle(doc_sizes, "sizes")

    sources = _plan_sources(doc_sizes, weights, budget, max_repeats, block_words)
    source_lookup = sources.withColumnRenamed("source", "name")
    documents = doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
    by_colour = sources.groupBy("colour").agg(F.sum("blocks").alias("blocks"))
    quotas = by_colour.toArrow().sort_by("colour")["blocks"].to_numpy()
    n_shards = -(-int(quotas.sum()) // blocks_per_shard)
    broadcast_quotas = docs.sparkSession.sparkContext.broadcast(quotas)

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield _shard_blocks(broadcast_quotas.value, shard, n_shards, seed)

    n_tasks = n_shards // 1024 + 1
    assignments = docs.sparkSession.range(
        0, n_shards, numPartitions=n_tasks
    ).mapInArrow(sample_blocks, "shard long, position long, colour long, block long")
    pieces = _split_into_blocks(documents, block_words, whole_documents, seed)
    # Force a sort-merge join. Spark would otherwise estimate the size of the assignments from the
    # few shard ids they are generated from, and broadcast them.
    pieces = pieces.join(assignments.hint("merge"), ["colour", "block"])
    return MixPlan(
        documents.select("doc_id", "size", "source", "source_size", "target"),
        pieces.select("shard", "position", "offset", "doc_id", "first_word", "n_words"),
    )


def mixed_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the whole rows of ``docs`` sampled by ``mix_sources``, once per occurrence.

    Each shard is contained in a single partition, in its shuffled order.
    """
    pieces = mix_sources(docs, weights, whole_documents=True, **options).pieces
    rows = deduplicate_by_id(docs, F.col("source").cast("string").desc())
    rows = rows.select(
        "doc_id", F.struct(*quote_column_names(docs.columns)).alias("row")
    )
    partitioned = pieces.join(rows, "doc_id").repartition("shard")
    return partitioned.sortWithinPartitions("shard", "position", "offset").select(
        "row.*"
    )


def capped_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add ``target``: each source's share, by ``weight``, of ``budget`` times the total
    ``source_size``, capped at ``max_repeats`` times its own size.

    Each iteration fixes the sources that have reached their caps and redistributes the remainder.
    """
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    is_invalid = ~F.coalesce((weight >= 0) & (weight < float("inf")), F.lit(False))
    totals = F.sum(size), F.sum(F.when(size > 0, weight)), F.count_if(is_invalid)
    total_size, uncapped_weight, n_invalid = sources.agg(*totals).first()
    if n_invalid or min(budget, max_repeats) < 0:
        raise ValueError("every source needs a weight, and nothing may be negative")
    cap = size * float(max_repeats)
    capped_size = 0
    total_target = budget * (total_size or 0)
    while uncapped_weight:
        share = (total_target - max_repeats * capped_size) * weight / uncapped_weight
        is_capped = (weight > 0) & (share >= cap)
        sums = F.sum(F.when(is_capped, size).otherwise(0)), F.sum(
            F.when(~is_capped, weight)
        )
        new_capped_size, uncapped_weight = sources.agg(*sums).first()
        if new_capped_size <= capped_size:
            return sources.withColumn("target", F.least(cap, share))
        capped_size = new_capped_size
    return sources.withColumn("target", F.when(weight > 0, cap).otherwise(0.0))


def sample_hypergeometric(
    rng: np.random.Generator, colour_counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample ``n_draws`` items without replacement and return the count of each colour.

    Each item is sampled with equal probability, then items are added or removed the same way until
    the total is exact, so the sample is uniform. Unlike NumPy's sampler it has no 10^9-item limit.
    """
    sampled = np.zeros_like(colour_counts)
    while deficit := n_draws - int(sampled.sum()):
        pool = colour_counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def shard_quotas(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-colour block counts of all shards before ``shard``, and of that shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    lo = 0
    hi = n_shards
    while hi - lo > 1:
        mid = (lo + hi) // 2
        left_capacity = total * mid // n_shards - total * lo // n_shards
        left = sample_hypergeometric(
            np.random.default_rng([seed, lo, hi]), quotas, left_capacity
        )
        if shard < mid:
            quotas, hi = left, mid
        else:
            quotas = quotas - left
            offsets = offsets + left
            lo = mid
    return offsets, quotas


def permute_indices(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a four-round Feistel network over the next power of four, cycle-walking until in range.
    """
    half_bits = ((np.frexp(sizes - 1)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(4):
            left, right = (
                right,
                left ^ mix64(keys[pending] + 4 * right + round_no) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target in ``words`` and ``blocks``, and its offset in its colour."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.expr(f"count(*) div {DOCUMENTS_PER_BUCKET} + 1 AS stretches"),
    )
    ranked = global_rank(totals, [F.asc_nulls_last("source")], "source_no")
    ranked = ranked.withColumn("source_no", F.col("source_no") - 1)
    if isinstance(weights, Mapping):
        lookup = [{"name": name, "given": weight} for name, weight in weights.items()]
        lookup = literal_frame(
            doc_sizes.sparkSession, lookup, "name string, given double"
        )
        ranked = ranked.join(lookup, F.expr("source <=> name"), "left").drop("name")
        weights = F.coalesce("given", F.lit(0))
    colour_window = Window.partitionBy("colour").orderBy("source_no")
    sources = (
        capped_targets(ranked.withColumn("weight", weights), budget, max_repeats)
        .selectExpr(
            "*", "bigint(bround(target)) AS words", f"source_no % {COLOURS} AS colour"
        )
        .withColumn("blocks", F.expr(f"(words + {block_words - 1}) div {block_words}"))
        .withColumn(
            "first_block", F.sum("blocks").over(colour_window) - F.col("blocks")
        )
    )
    return settle(sources, "sources")


def _shard_blocks(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> pa.RecordBatch:
    offsets, counts = shard_quotas(quotas, shard, n_shards, seed)
    colour = repeat_group_ids(counts)
    keys = mix64(mix64(colour) + np.uint64(seed))
    return pa.record_batch(
        {
            "shard": np.full(len(colour), shard),
            "position": np.random.default_rng([seed, shard, shard + 1]).permutation(
                len(colour)
            ),
            "colour": colour,
            "block": permute_indices(
                concat_ranges(offsets, counts), quotas[colour], keys
            ),
        }
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, whole_documents: bool, seed: int
) -> DataFrame:
    """Return the document pieces that make up each ``block`` of each source's stream.

    Each source is hashed into buckets (``stretch``) that are summed separately, so a large source
    does not become a hot key.
    """
    bucket_keys = ["source_no", "stretch"]
    bucketed = documents.filter("size > 0 AND words > 0").withColumn(
        "stretch", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("stretches"))
    )
    source_window = Window.partitionBy("source_no").orderBy("stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            (F.sum("size").over(source_window) - F.col("size")).alias("origin"),
        )
    )
    copies = (
        bucketed.join(bucket_offsets, bucket_keys)
        .withColumn(
            "first", F.col("origin") + F.sum("size").over(bucket_window) - F.col("size")
        )
        .filter("first < words")
        .withColumn(
            "begin", F.explode(F.sequence("first", F.col("words") - 1, "source_size"))
        )
    )
    if whole_documents:
        return copies.filter("2 * begin + size <= 2 * words").selectExpr(
            "colour",
            f"first_block + begin div {block_words} AS block",
            f"begin % {block_words} AS offset",
            "doc_id",
            "0L AS first_word",
            "size AS n_words",
        )
    blocks_expr = f"sequence(begin div {block_words}, (end - 1) div {block_words})"
    return (
        copies.withColumn("end", F.expr("least(begin + size, words)"))
        .withColumn("block", F.explode(F.expr(blocks_expr)))
        .withColumn("start", F.expr(f"greatest(begin, block * {block_words})"))
        .selectExpr(
            "colour",
            "first_block + block AS block",
            f"start % {block_words} AS offset",
            "doc_id",
            "start - begin AS first_word",
            f"least(end, (block + 1) * {block_words}) - start AS n_words",
        )
    )
