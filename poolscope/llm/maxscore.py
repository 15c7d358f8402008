"""Exact top-k search by integer inner product, with MaxScore pruning.

A dimension is a *term*, and the candidates' components in it are its *postings*. Their minimum and
maximum bound the term's contribution to a query's score. Once a query has ``k`` hits, the terms
whose bounds sum to less than the k-th score are *non-essential*: they cannot put a candidate in the
top k by themselves. Only the essential postings are traversed. The others are probed in descending
order of bound, for as long as a candidate can still reach the top k (Turtle and Flood,
"Query evaluation: strategies and optimizations", 1995).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A task
searches one shard for one block, and the shards' hits are merged. Blocks are processed in
sequential waves.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import numbers, repeat_group_ids, concat_ranges
from poolscope.llm.frames import settle, limit_arrow_batch_size
from poolscope.llm.ranking import BLOCKS_PER_WAVE, search_in_waves, merge_top_k

TILE_COMPONENTS = 4 << 20
WINDOW_VECTORS = 4096
QUERY_BATCH_SIZE = 256
MAX_COPIES_PER_STEP = 64
# A probe costs far more than a traversed posting, so the sum of non-essential bounds is limited to
# this fraction of the score threshold. Any fraction up to 1 gives the same hits.
NON_ESSENTIAL_SHARE = 0.5

_MAX_TASKS = 1 << 17
_PACKED_DDL = "part long, ids binary, width int, component_bytes int, components binary"
_HITS_DDL = "query_id long, vec_id long, score long"


class Hits(NamedTuple):
    """Pairs of query and candidate row indices with their scores, plus the total probe count."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    probes: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` quantized as ``floor(scale * x)``.

    The vector is null if the embedding is null or contains a null or non-finite component.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    vector = F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))
    return embeddings.select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    skip_own: bool = False,
    tile_components: int = TILE_COMPONENTS,
    blocks_per_wave: int = BLOCKS_PER_WAVE,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and the integer array ``vector``; other columns are ignored. Ties go
    to the smaller id. ``skip_own`` excludes the candidate with the same id as the query. A shard or
    block holds about ``tile_components`` values, and at least one vector regardless of its length.
    Only the tiles of ``blocks_per_wave`` blocks are shuffled at a time.

    Rows with a null id, vector or component are dropped. For duplicate ids, the greatest vector is
    kept. Shorter or empty vectors are zero-padded. If either input is empty, so is the result. The
    job fails if components are so large that a score could exceed 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    limit_arrow_batch_size(spark)
    blocks, n_blocks = _pack_vectors(queries, tile_components, 1)
    shards, n_shards = _pack_vectors(
        candidates, tile_components, spark.sparkContext.defaultParallelism
    )
    if n_blocks > blocks_per_wave:
        blocks, shards = settle(blocks, "blocks", bulky=True), settle(
            shards, "shards", bulky=True
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        if len(tile) < 2:
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        (vec_ids, vectors), (query_ids, query_vectors) = map(
            _unpack_vectors, tile.sort_by("asks").to_pylist()
        )
        hits = search_shard(query_vectors, vectors, k + skip_own)
        pairs = {"query_id": query_ids[hits.queries], "vec_id": vec_ids[hits.rows]}
        return pa.table(pairs | {"score": hits.scores})

    def search_wave(wave: range) -> DataFrame:
        wave_blocks = blocks.filter(F.col("part").between(wave[0], wave[-1]))
        block_replicas = replicate_rows(wave_blocks, len(wave), n_shards).selectExpr(
            "*", "true AS asks", f"(part - {wave[0]}) * {n_shards} + copy AS tile"
        )
        shard_replicas = replicate_rows(shards, n_shards, len(wave)).selectExpr(
            "*", "false AS asks", f"copy * {n_shards} + part AS tile"
        )
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        n_tasks = min(2 * len(wave) * n_shards, _MAX_TASKS)
        tiles = (
            block_replicas.union(shard_replicas)
            .repartition(n_tasks, "tile")
            .groupBy("tile")
        )
        hits = tiles.applyInArrow(search_tile, _HITS_DDL)
        return merge_top_k(
            hits.filter("query_id != vec_id") if skip_own else hits, "vec_id", k
        )

    return search_in_waves(search_wave, n_blocks, blocks_per_wave)


def replicate_rows(
    parts: DataFrame, n_parts: int, n_copies: int, at_once: int = MAX_COPIES_PER_STEP
) -> DataFrame:
    """Replicate each of ``n_parts`` large rows ``n_copies`` times, with a 0-based ``copy`` index.

    Each step copies a row at most ``at_once`` times, with a repartition between steps.
    """
    rows = parts.selectExpr("*", "0L AS copy")
    strides = [1]
    while strides[-1] * at_once < n_copies:
        strides.append(strides[-1] * at_once)
    for stride in reversed(strides):
        last_copy = f"least(copy + {stride * at_once}, {n_copies}) - 1"
        rows = rows.withColumn(
            "copy", F.expr(f"explode(sequence(copy, {last_copy}, {stride}L))")
        )
        if stride > 1:
            rows = rows.repartition(
                min(n_parts * n_copies // stride + 1, _MAX_TASKS), "part", "copy"
            )
    return rows


def search_shard(queries: np.ndarray, vectors: np.ndarray, k: int) -> Hits:
    """Return the top ``k`` rows of ``vectors`` for each query; ties go to the lower row index."""
    width = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :width]
    vectors = vectors[:, :width]
    score_bound = (
        int(_max_abs_components(queries) @ _max_abs_components(vectors) * 1.001) + 1
    )
    if score_bound >= 2**62:
        raise OverflowError("the inner products of these vectors may not fit 64 bits")
    # Doubles multiply faster, and are exact up to 53 bits.
    dtype = np.float64 if score_bound < 2**52 else np.int64
    best_scores = np.full((len(queries), k), -score_bound, dtype)
    best_rows = np.full((len(queries), k), -1)
    probes = 0

    for window in _candidate_windows(len(vectors), k):
        postings = np.ascontiguousarray(vectors[window].T, dtype)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            hits = maxscore_pass(
                queries[batch].astype(dtype), postings, best_scores[batch, -1]
            )
            _merge_top_k(best_scores[batch], best_rows[batch], hits, window.start)
            probes += hits.probes
    filled = np.nonzero(best_rows >= 0)
    return Hits(
        filled[0], best_rows[filled], best_scores[filled].astype(np.int64), probes
    )


def maxscore_pass(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> Hits:
    """Run one MaxScore pass and return the candidates that score above each query's threshold.

    ``weights`` has a row per query, and ``postings`` a row per term with a column per candidate.
    """
    extremes = postings.min(axis=1, initial=0), postings.max(axis=1, initial=0)
    bounds = np.maximum(*(weights * extreme for extreme in extremes))
    term_order = np.argsort(bounds, axis=1)
    # Column n holds the maximum contribution of a query's n lowest-bound terms.
    cum_bounds = np.pad(
        np.take_along_axis(bounds, term_order, 1).cumsum(axis=1), ((0, 0), (1, 0))
    )
    is_non_essential = cum_bounds[:, 1:] <= NON_ESSENTIAL_SHARE * thresholds[:, None]
    is_essential = np.empty_like(is_non_essential)
    np.put_along_axis(is_essential, term_order, ~is_non_essential, 1)

    query_idx = np.arange(len(weights))
    n_unprobed = is_non_essential.sum(axis=1)
    traversed = is_essential.any(axis=0)
    partial_scores = (weights * is_essential)[:, traversed] @ postings[traversed]
    cells = np.flatnonzero(
        partial_scores > (thresholds - cum_bounds[query_idx, n_unprobed])[:, None]
    )
    (queries, rows), scores, probes = (
        divmod(cells, postings.shape[1]),
        partial_scores.take(cells),
        0,
    )

    while len(queries) and n_unprobed.any():
        terms = term_order[query_idx, n_unprobed - 1]
        weight = weights[query_idx, terms] * (n_unprobed > 0)
        n_unprobed = np.maximum(n_unprobed - 1, 0)
        scores += weight[queries] * postings[terms[queries], rows]
        probes += len(queries)
        competitive = scores > (thresholds - cum_bounds[query_idx, n_unprobed])[queries]
        queries = queries[competitive]
        rows = rows[competitive]
        scores = scores[competitive]
    return Hits(queries, rows, scores, probes)


def _candidate_windows(n_candidates: int, k: int) -> Iterator[slice]:
    """Yield candidate windows, each bounded separately. Early ones are small to seed thresholds."""
    start = 0
    while start < n_candidates:
        end = start + max(k, min(start, WINDOW_VECTORS))
        yield slice(start, end)
        start = end


def _merge_top_k(
    best_scores: np.ndarray, best_rows: np.ndarray, hits: Hits, row_offset: int
) -> None:
    """Merge the hits of a later window into each query's sorted top k, in place."""
    n_queries, k = best_scores.shape
    queries = np.concatenate([np.repeat(np.arange(n_queries), k), hits.queries])
    rows = np.concatenate([best_rows.ravel(), hits.rows + row_offset])
    scores = np.concatenate([best_scores.ravel(), hits.scores])
    order = np.lexsort((-scores, queries))
    top_k = order[
        np.searchsorted(queries[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    best_scores[:], best_rows[:] = scores[top_k], rows[top_k]


def _max_abs_components(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(
        vectors.max(axis=0).astype(float), -vectors.min(axis=0).astype(float)
    )


def _pack_vectors(
    df: DataFrame, max_components: int, min_parts: int
) -> tuple[DataFrame, int]:
    """Pack each hash partition into one row, in id order. Return these and the partition count."""
    rows = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    count, width = rows.agg(F.count("*"), F.max(F.array_size("vector"))).first()
    n_parts = max(
        count * (width or 1) // max_components, min(min_parts, count // WINDOW_VECTORS)
    )
    n_parts = min(n_parts, count) + 1

    def pack(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id")
        sizes = numbers(pc.list_value_length(part["vector"]))
        values = numbers(pc.list_flatten(part["vector"]))
        min_dtype = np.min_scalar_type(
            min(values.min(initial=0), -1 - values.max(initial=0))
        )
        matrix = np.zeros((len(part), sizes.max()), min_dtype)
        matrix[repeat_group_ids(sizes), concat_ranges(0, sizes)] = values
        return pa.table(
            {
                "part": [key[0].as_py()],
                "ids": [numbers(part["vec_id"]).tobytes()],
                "width": np.int32([matrix.shape[1]]),
                "component_bytes": np.int32([matrix.itemsize]),
                "components": [matrix.tobytes()],
            }
        )

    # Filtering after the aggregation keeps Spark from computing the vectors a second time.
    max_valid_vector = F.expr(
        "max(if(exists(vector, x -> x IS NULL), NULL, vector)) AS vector"
    )
    deduplicated = rows.groupBy("vec_id").agg(max_valid_vector).dropna()
    partitioned = deduplicated.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts))
    )
    return partitioned.groupBy("part").applyInArrow(pack, _PACKED_DDL), n_parts


def _unpack_vectors(part: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(part["ids"], np.int64)
    components = np.frombuffer(part["components"], f"i{part['component_bytes']}")
    return ids, components.reshape(len(ids), part["width"])
