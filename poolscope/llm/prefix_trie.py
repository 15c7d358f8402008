"""Build a prefix trie of conversation turns using van Emde Boas recursion.

Sequences are split at half the trie height, and each prefix is identified by a hash. The upper
halves form the upper trie, and the lower halves form forests rooted at those hashes. Both are the
same problem at half the height, so they are split recursively as rows of a single DataFrame until
each forest has one level of nodes. The totals of each lower forest are then propagated along the
path in the upper trie that leads to its root. Exactly one split separates a node from any given
descendant, so each descendant is counted once.

The number of shuffles is not proportional to the depth, and texts are shuffled as digests. Shared
prefixes are pre-aggregated before each shuffle, and long conversations are stored in pieces of
bounded length.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.frames import settle, limit_arrow_batch_size
from poolscope.operators.joins import join_summary
from poolscope.operators.running import running_sums

PIECE_BITS = 10
NODE_KEY = ["conv_id", "depth"]

_ID_RANGE_BITS = 16
# ``roots`` lists the roots of the nested forests that contain a path, outermost first.
_NO_ROOTS = "CAST(array() AS array<struct<name: binary, depth: bigint>>)"
_ROOT_NAME = "coalesce(try_element_at(roots, -1).name, X'')"


class Trie(NamedTuple):
    """A trie whose nodes are keyed by their minimum ``conv_id`` and ``depth`` (0 for the root).

    ``nodes`` also has ``parent_conv_id``, the conversation count (``n_convs``) and ``n_children``.
    ``n_leaves`` and ``saved_tokens`` are totals over the subtree, including the node itself.
    ``saved_tokens`` is the number of tokens saved by processing each shared turn only once.

    ``paths`` maps each ``conv_id`` and ``depth`` to the ``node_conv_id`` of the node it visits.
    """

    nodes: DataFrame
    paths: DataFrame


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns and return their ``conv_id``, ``depth``, ``symbol`` and ``n_tokens``.

    The input needs ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are
    ignored. Each conversation also gets an empty root row at depth 0.

    The symbol is the SHA-256 of role and text truncated to 128 bits, and a token is a UTF-8 byte.
    Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, texts may have any length, and rows
    with a null ``conv_id`` are dropped.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "array(bigint(turn)) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    ties = settle(
        turns.groupBy("conv_id", "turn").count().filter("count > 1"), "tied-turns"
    )
    hashed_turns = turns.join(ties, ["conv_id", "turn"], "left").selectExpr(
        "conv_id",
        "turn",
        f"coalesce(turn[0], {-(2**63)}L) AS tick_index",
        "if(count > 1, array(role, text), NULL) AS tie_break",
        _digest_sql("concat(octet_length(role), ':', role, text)") + " AS symbol",
        "bigint(octet_length(text)) AS n_tokens",
        "1L AS step",
    )
    order_cols = [F.col("turn"), F.col("tie_break")]
    numbered = running_sums(hashed_turns, ["conv_id"], {"depth": "step"}, order_cols)
    root_step = "struct(0L AS depth, X'' AS symbol, 0L AS n_tokens)"
    turn_step = "struct(depth, symbol, n_tokens)"
    steps = f"if(depth = 1, array({root_step}, {turn_step}), array({turn_step}))"
    return numbered.selectExpr("conv_id", f"inline({steps})")


def build_trie(turns: DataFrame, piece_bits: int = PIECE_BITS) -> Trie:
    """Build the trie from the output of ``number_turns``. Depths must be consecutive from 0.

    No row holds more than ``2^piece_bits`` turns. Empty input yields an empty trie with no root.
    """
    pieces = turns.groupBy(
        "conv_id", F.expr(f"depth >> {piece_bits} << {piece_bits} AS base")
    ).agg(
        F.sort_array(F.collect_list(F.struct("depth", "symbol", "n_tokens"))).alias(
            "steps"
        )
    )
    pieces = settle(pieces, "pieces", bulky=True)
    max_depth = pieces.agg(F.expr("max(base + size(steps) - 1)")).first()[0] or 0
    height = 1 << max_depth.bit_length()
    piece_height = min(height, 1 << piece_bits)

    paths = pieces.withColumn("roots", F.expr(_NO_ROOTS))
    if height > piece_height:
        split_fn = partial(_split_between_pieces, _piece_digests(pieces))
        tail_paths = _split_recursively(
            paths.filter("base > 0"), height, piece_height, split_fn
        )
        paths = paths.filter("base = 0").unionByName(tail_paths)
    single_steps = _split_recursively(paths, piece_height, 1, _split_within_pieces)
    visits = settle(
        single_steps.select("conv_id", "roots", F.inline("steps")), "visits", True
    )

    # In a forest of height one, a node is identified by its root and symbol.
    visits = visits.withColumn(
        "node", F.expr(_digest_sql(f"concat({_ROOT_NAME}, symbol)"))
    )
    nodes = visits.groupBy("node", "roots", "depth", "n_tokens").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = settle(
        nodes.withColumn("saved", F.expr("(n_convs - 1) * n_tokens")), "nodes", True
    )
    node_paths = visits.join(
        nodes.selectExpr("node", "conv_id AS node_conv_id"), "node"
    )
    node_paths = settle(
        node_paths.select(*NODE_KEY, "node_conv_id"), "paths", bulky=True
    )
    return Trie(_attach_subtrees(nodes, node_paths, piece_height), node_paths)


def get_terminal_nodes(trie: Trie) -> DataFrame:
    """Return the ``conv_id`` and ``depth`` of the last node of each conversation (``member``)."""
    return trie.paths.groupBy(F.col("conv_id").alias("member")).agg(
        F.max_by("node_conv_id", "depth").alias("conv_id"),
        F.max("depth").alias("depth"),
    )


def with_ending_hashes(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``: the hex SHA-256 of the ascending, comma-separated ids
    of the conversations that end at each node, or of the empty string if there are none.

    Ids are sorted and concatenated in parallel by id range. SHA-256 cannot be parallelised, so a
    node's ranges are then streamed through a single task without all being held in memory at once.
    """
    limit_arrow_batch_size(trie.nodes.sparkSession)
    id_ranges = (
        get_terminal_nodes(trie)
        .groupBy(*NODE_KEY, F.shiftright("member", _ID_RANGE_BITS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
    )
    sorted_ranges = id_ranges.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "range"
    )
    digests = sorted_ranges.mapInArrow(
        _hash_ranges, "conv_id long, depth long, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        empty_digest, ["ends_sha256"]
    )


def _digest_sql(expr: str) -> str:
    return f"unhex(left(sha2({expr}, 256), 32))"


def _lower_half_roots_sql(upper_half: str, depth: str) -> str:
    """Return SQL for a lower half's ``roots``, appending a hash of the root and the upper half."""
    root_hash = _digest_sql(f"concat({_ROOT_NAME}, binary({upper_half}))")
    return f"array_append(roots, struct({root_hash} AS name, {depth} AS depth))"


def _split_recursively(
    paths: DataFrame,
    height: int,
    min_height: int,
    split_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Recursively halve the paths, reducing the forests from ``height`` to ``min_height``."""
    if height == min_height:
        return paths
    return _split_recursively(
        split_fn(paths, height // 2), height // 2, min_height, split_fn
    )


def _split_within_pieces(paths: DataFrame, half: int) -> DataFrame:
    """Split each path into an upper half and, if it is long enough, a lower half."""
    symbols = f"array_join(CAST(slice(steps.symbol, 1, {half}) AS array<string>), '')"
    roots = _lower_half_roots_sql(symbols, f"steps[{half - 1}].depth")
    upper = f"struct(roots, slice(steps, 1, {half}) AS steps)"
    lower = f"struct({roots} AS roots, slice(steps, {half + 1}, {half}) AS steps)"
    halves = f"if(size(steps) > {half}, array({upper}, {lower}), array(struct(roots, steps)))"
    return paths.selectExpr("conv_id", f"inline({halves})")


def _split_between_pieces(
    digests: DataFrame, pieces: DataFrame, half: int
) -> DataFrame:
    """Split paths at piece boundaries. Pieces stay in separate rows; only digests are combined."""
    split_depth = F.expr(f"base - base % {2 * half} + {half - 1}")
    upper_halves = (
        digests.filter(f"base % {2 * half} < {half}")
        .groupBy("conv_id", split_depth.alias("cut"))
        .agg(F.expr("concat_ws(' ', bit_xor(high), bit_xor(low)) AS upper_half"))
    )
    roots = F.expr(
        f"if(base > cut, {_lower_half_roots_sql('upper_half', 'cut')}, roots)"
    )
    joined = join_summary(
        pieces.withColumn("cut", split_depth), upper_halves, ["conv_id", "cut"]
    )
    return joined.withColumn("roots", roots).select(pieces.columns)


def _piece_digests(pieces: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each piece, depths included, for multi-piece conversations."""
    long_conv_pieces = pieces.join(pieces.filter("base > 0"), "conv_id", "left_semi")
    hashes = "xxhash64(1, steps) AS high", "xxhash64(2, steps) AS low"
    return settle(
        long_conv_pieces.selectExpr("conv_id", "base", *hashes), "piece-digests"
    )


def _attach_subtrees(
    nodes: DataFrame, paths: DataFrame, piece_height: int
) -> DataFrame:
    """Return each node with its parent id and subtree totals summed over the forests below it."""
    siblings = nodes.groupBy("roots", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n"),
        F.sum("saved").alias("saved"),
    )
    forests = (
        siblings.selectExpr("*", "inline(roots) AS (root, cut)")
        .groupBy("root", "cut")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.expr("sum(if(depth = cut + 1, n, 0)) AS children"),
            # A tree's leaf count is 1 plus the sum of (children - 1) over its internal nodes.
            F.expr("sum(n - 1) AS leaves"),
            F.sum("saved").alias("saved"),
        )
    )
    # All conversations in a forest share its upper path, which starts at depth cut & (cut + 1).
    descendant_stats = (
        forests.selectExpr(
            "*", f"explode(sequence(cut & (cut + 1), cut, {piece_height})) AS base"
        )
        .selectExpr(
            "*",
            f"explode(sequence(base, least(base + {piece_height - 1}, cut))) AS depth",
        )
        .join(paths, NODE_KEY)
        .selectExpr(
            "node_conv_id AS conv_id",
            "depth",
            "if(depth = cut, children, 0) AS children",
            "leaves",
            "saved",
            "0L AS n_convs",
        )
    )
    node_stats = nodes.selectExpr(
        *NODE_KEY, "0L AS children", "1L AS leaves", "saved", "n_convs"
    )
    totals = (
        node_stats.unionByName(descendant_stats)
        .groupBy(*NODE_KEY)
        .agg(
            F.sum("n_convs").alias("n_convs"),
            F.sum("children").alias("n_children"),
            F.sum("leaves").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
        )
    )
    parents = paths.selectExpr(
        "conv_id", "depth + 1 AS depth", "node_conv_id AS parent_conv_id"
    )
    return totals.join(parents, NODE_KEY, "left").select(
        *NODE_KEY, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def _hash_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        columns = (
            batch.select([*NODE_KEY, "ids"]).to_pydict().values() for batch in batches
        )
        rows = (row for batch in columns for row in zip(*batch))
        for node_key, id_ranges in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(id_ranges)[-1].encode())
            for *_, ids in id_ranges:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    for chunk in batched(iter_digests(), 10_000):
        yield pa.record_batch(
            [*map(pa.array, zip(*chunk))], names=[*NODE_KEY, "ends_sha256"]
        )
