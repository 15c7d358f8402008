"""Test the conversation trie against a brute-force prefix dictionary. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from poolscope.llm import prefix_trie, queries
from tests.support.compare import read_table_rows, collect_sorted_tuples

TURNS_DDL = "conv_id long, turn long, role string, text string"


def build_sequences(rows: list[tuple]) -> dict[int, tuple]:
    cleaned = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    sequences = defaultdict(tuple)
    for conv_id, _, _, *turn in sorted(cleaned):
        sequences[conv_id] += (tuple(turn),)
    return dict(sequences)


def brute_force_prefixes(sequences: dict[int, tuple]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_bytes[node[:depth]] += (len(ids) - 1) * len(
                node[-1][1].encode() if node else ""
            )
    node_rows = []
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(sequences[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        totals = len(ids), child_counts[node], leaf_counts[node], saved_bytes[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        node_rows.append((ids[0], len(node), parent, *totals, digest))
    return sorted(node_rows)


def build_trie_from_rows(spark, rows: list[tuple], **options) -> prefix_trie.Trie:
    turns_df = spark.createDataFrame(rows, TURNS_DDL)
    conflicting_df = turns_df.selectExpr(
        "*", *(f"'x' AS {n}" for n in ("depth", "count", "symbol"))
    )
    return prefix_trie.build_trie(prefix_trie.number_turns(conflicting_df), **options)


def test_small_trie_matches_hand_computed_nodes(spark):
    chats = {
        7: ["hi", "héllo", "bye"],
        3: ["hi", "héllo"],
        5: ["hi", "what"],
        9: ["yo"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chat in chats.items()
        for turn, text in enumerate(chat)
    ]
    trie = build_trie_from_rows(spark, rows)
    assert collect_sorted_tuples(trie.nodes) == [
        (3, 0, None, 4, 2, 3, 10),
        (3, 1, 3, 3, 2, 2, 10),
        (3, 2, 3, 2, 1, 1, 6),
        (5, 2, 3, 1, 0, 1, 0),
        (7, 3, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    assert collect_sorted_tuples(prefix_trie.get_terminal_nodes(trie)) == [
        (3, 3, 2),
        (5, 5, 2),
        (7, 7, 3),
        (9, 9, 1),
    ]


@pytest.mark.parametrize("piece_bits", [2, 10])
def test_deep_and_skewed_trie_matches_brute_force_across_piece_sizes(spark, piece_bits):
    rng, chats = random.Random(6), [[]]
    for _ in range(120):
        base_chat = rng.choice(chats)
        extra_turns = rng.choices(["a", "bb", "ccc"], k=rng.randint(1, 20))
        chats.append(base_chat[: rng.randint(0, len(base_chat))] + extra_turns)
    chats += [chats[5]] * 60 + [["a"] * length for length in (31, 32, 33, 63, 64)]
    # These two conversations contain the same pieces in a different order.
    chats += [
        ["a"] * 3 + [x] * 4 + [y] * 4 + ["a"] * 9 for x, y in (("a", "bb"), ("bb", "a"))
    ]
    ids = rng.sample(range(-300_000, 300_000), len(chats))
    rows = [
        (conv_id, 5000 * turn - 20_000, "user", text)
        for conv_id, chat in zip(ids, chats)
        for turn, text in enumerate(chat)
    ]
    rng.shuffle(rows)
    nodes = prefix_trie.with_ending_hashes(
        build_trie_from_rows(spark, rows, piece_bits=piece_bits)
    )
    assert collect_sorted_tuples(nodes) == brute_force_prefixes(build_sequences(rows))


def test_edge_case_rows_match_brute_force(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[(1, None, None, None), (1, -(2**63), "", "x"), (1, 2, "user", long_text)],
        *[
            (2, 0, "", ""),
            (2, 1, None, "x"),
            (2, 9, "user", long_text),
            (2, 9, "user", long_text),
        ],
        *[(3, 1, "b", "a"), (3, 1, "a", "z"), (3, 1, "a", "b"), (3, None, "z", "z")],
        *[(4, None, "z", "z"), (4, 1, "a", "b"), (4, 2, "a", "z"), (4, 3, "", "ba")],
        *[(5, None, "z", "z"), (5, None, "a", "a"), (None, 0, "user", "lost")],
    ]
    nodes = prefix_trie.with_ending_hashes(build_trie_from_rows(spark, rows))
    assert collect_sorted_tuples(nodes) == brute_force_prefixes(build_sequences(rows))
    assert (
        prefix_trie.with_ending_hashes(build_trie_from_rows(spark, [])).collect() == []
    )


def test_conversation_trie_query_matches_brute_force_on_full_table(spark, odd_dir):
    rows = [tuple(row.values()) for row in read_table_rows(odd_dir, "conversations")]
    assert collect_sorted_tuples(
        queries.conversation_trie(spark, odd_dir)
    ) == brute_force_prefixes(build_sequences(rows))
