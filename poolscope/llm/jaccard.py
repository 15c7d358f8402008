"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Implements the partition method of Deng, Li, Wen and Feng (PVLDB 9(4), 2015). Two similar sets
differ in at most *h* shingles. Sets in the same size band hash their shingles into the same
segments, and an inverted index stores each segment's subset and its 1-deletion variants (the subset
with one shingle removed). Each set allocates *h* + 1 probes across its segments: the first probe of
a segment finds the sets that match it exactly, the second those that differ by one shingle. A set
that no probe finds differs in more than *h* shingles. Probes target the shortest posting lists, so
boilerplate is rarely probed and most sets have no candidates.

Candidates are verified against the actual words, in bounded-size tiles that return a spanning
forest instead of pairs. Members of a large near-duplicate cluster are first compared only with its
most central member, the hub. Those that link to the hub need not be compared with each other; all
other candidate pairs are verified.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    LOW_32,
    run_start_mask,
    label_components,
    to_list_array,
    numbers,
    group_offsets,
    order_by,
    repeat_group_ids,
    concat_ranges,
    find_runs,
    mix64,
    hash_bucket,
)
from poolscope.llm.blocks import BLOCK_BYTES, Blocks, BlockKeys
from poolscope.llm.frames import (
    find_exact_duplicates,
    deduplicate_by_id,
    quote_column_names,
    settle,
    find_connected_components,
)
from poolscope.llm.parcels import FAN_OUT
from poolscope.llm.text import Texts
from poolscope.operators.joins import join_summary

TILE_DOCUMENTS = 256
# A document takes one extra slot in a tile for each multiple of this many bytes.
_BYTES_PER_TILE_SLOT = 4096
_WHOLE, _LESS_ONE = 0, 1
_INDEXED_DDL = (
    "doc_id long, n_shingles long, cost long, seats long, text string,"
    " probes array<long>, postings array<long>"
)


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = TILE_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest connected id.

    Two documents are linked if their sets of distinct shingles, after ASCII lowercasing, have an
    exact Jaccard similarity of at least ``threshold``. A text shorter than ``shingle_words`` forms
    a single shingle. A text that is null or has no words has no shingles and is never linked.

    Rows with a null id are dropped, duplicate ids count once (see ``Blocks``), other columns are
    ignored, and empty input gives empty output.
    A very long text is processed by a single task, which needs up to 70 times its size in memory.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words positive")
    scheme = _SignatureScheme(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    docs = docs.select("doc_id", "text")
    duplicates = find_exact_duplicates(docs)
    blocks = Blocks(docs, block_bytes, skip=duplicates)
    indexed = blocks.census(
        scheme.signatures,
        _allocate_probes,
        _INDEXED_DDL,
        keys_per_byte=0.25,
        n_kinds=2,
        fan_out=fan_out,
    )
    indexed = settle(indexed, "index", bulky=True)
    links = _verified_links(indexed.filter("cost > 0"), scheme, tile_documents)
    components = find_connected_components(links).withColumnRenamed("node", "doc_id")
    groups = indexed.join(components, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )
    groups = settle(groups, "groups")
    duplicate_groups = duplicates.join(
        groups.withColumnRenamed("doc_id", "first_id"), "first_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, component_id) AS component_id",
    )
    return groups.unionByName(duplicate_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group from ``similar_groups``."""
    groups = similar_groups(docs, shingle_words, threshold)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    return (
        deduplicate_by_id(docs)
        .join(canonical_ids, "doc_id", "left_semi")
        .select(quote_column_names(docs.columns))
    )


class _Segments(NamedTuple):
    """A block's segment layout. Each *member*, a (set, size band) pair, has a range of slots."""

    set_sizes: np.ndarray
    member_row: np.ndarray
    member_slots: np.ndarray
    member_steps: np.ndarray
    slot_of_key: np.ndarray


@dataclass(frozen=True)
class _SignatureScheme:
    shingle_words: int
    threshold: Fraction

    def max_difference(self, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of similar sets sharing ``overlap`` shingles."""
        numer, denom = self.threshold.as_integer_ratio()
        return overlap * (denom - numer) // numer

    def signatures(self, docs: pa.Table) -> BlockKeys:
        """Build a block's index entries. Band ``b`` covers pairs whose smaller size has b bits."""
        words = Texts.of(docs["text"]).lower().words()
        shingles = words.shingle_hashes(self.shingle_words)
        rows = repeat_group_ids(words.shingle_counts(self.shingle_words))
        shingles = shingles[order_by(rows, shingles >> 32, shingles & LOW_32)]
        distinct = run_start_mask(rows, shingles)
        shingles = shingles[distinct]
        sizes = np.bincount(rows[distinct], minlength=len(docs))

        numer, denom = self.threshold.as_integer_ratio()
        min_band = np.frexp(-(-sizes * numer // denom))[1]
        max_band = np.frexp(sizes)[1]
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        row = repeat_group_ids(n_bands)
        band = concat_ranges(min_band, n_bands)
        max_size = (1 << band) - 1
        # Use enough segments that the band's largest set can skip a third of its possible probes.
        n_slots = self.max_difference(max_size) * 3 // 4 + 1
        n_probes = self.max_difference(np.minimum(sizes[row], max_size)) + 1

        member = repeat_group_ids(sizes[row])
        shingles = shingles[concat_ranges(group_offsets(sizes)[row], sizes[row])]
        slot = group_offsets(n_slots)[member] + hash_bucket(shingles, n_slots[member])
        subsets = mix64(concat_ranges(band << 40, n_slots))
        np.add.at(subsets, slot, shingles)
        hashes = mix64(np.concatenate([subsets, subsets[slot] - shingles]))
        slots = np.concatenate([np.arange(len(subsets)), slot], dtype=np.int32)
        kinds = np.repeat(np.uint8([_WHOLE, _LESS_ONE]), [len(subsets), len(slot)])
        key_rows = np.repeat(row.astype(np.int32), n_slots)[slots]
        return BlockKeys(
            hashes, key_rows, kinds, _Segments(sizes, row, n_slots, n_probes, slots)
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Link each non-root document to its component's root within the tile, preferring hubs."""
        tile = tile.sort_by([("is_hub", "descending"), ("doc_id", "ascending")])
        n_docs = len(tile)
        words = Texts.of(tile["text"]).lower().words()
        codes = words.shingle_codes(self.shingle_words).astype(np.int64)
        cells = np.sort(
            codes * n_docs + repeat_group_ids(words.shingle_counts(self.shingle_words))
        )
        codes, rows = np.divmod(cells[run_start_mask(cells)], n_docs)
        sizes = np.bincount(rows, minlength=n_docs)

        starts, doc_freqs = find_runs(codes)
        starts = starts[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        overlap = np.zeros((n_docs, n_docs), np.int64)
        for i in range(0, len(starts), 4096):
            freqs = doc_freqs[i : i + 4096]
            incidence = np.zeros((n_docs, len(freqs)), np.float32)
            incidence[
                rows[concat_ranges(starts[i : i + 4096], freqs)],
                repeat_group_ids(freqs),
            ] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)

        numer, denom = self.threshold.as_integer_ratio()
        roots = label_components(
            denom * overlap >= numer * (sizes + sizes[:, None] - overlap)
        )
        ids = numbers(tile["doc_id"])
        is_child = roots != np.arange(n_docs)
        return pa.table({"doc_id": ids[is_child], "root": ids[roots[is_child]]})


def _allocate_probes(
    _: int, docs: pa.Table, keys: BlockKeys, holders: np.ndarray
) -> pa.Table:
    """Return ``_INDEXED_DDL`` rows with each set's cheapest probes and its own posting lists.

    Either set of a similar pair would find the other, so a set with zero probe cost has no match.
    Its lists and text are not needed downstream and are omitted.
    """
    sizes, member_row, member_slots, n_probes, slot = keys.context
    is_whole = keys.kinds == _WHOLE
    n_whole, n_less_one = holders.astype(np.int64).T
    n_near = np.where(is_whole, n_less_one, n_whole)
    costs = np.column_stack(
        [n_whole[is_whole] - 1, np.bincount(slot, n_near).astype(np.int64)]
    )

    # Greedily select the cheapest probes, never taking a segment's second probe before its first.
    sort_key = np.minimum(np.maximum.accumulate(costs, axis=1).ravel(), int(LOW_32))
    member = repeat_group_ids(2 * member_slots)
    selected = order_by(member, sort_key)[
        concat_ranges(2 * group_offsets(member_slots)[:-1], n_probes)
    ]
    is_selected = np.zeros(costs.shape, bool)
    is_selected.ravel()[selected] = True
    member_cost = np.bincount(member[selected], costs.ravel()[selected], len(n_probes))
    cost = np.bincount(member_row, member_cost, len(docs)).astype(np.int64)

    active = np.flatnonzero(np.repeat(member_cost > 0, member_slots)[slot])
    has_exact = is_whole[active] & (n_whole[active] > 1)
    has_near = n_near[active] > 0
    list_ids = (keys.hashes[active] << 1 | keys.kinds[active]).view(np.int64)
    probe_exact = has_exact & is_selected[slot[active], 0]
    probe_near = has_near & is_selected[slot[active], 1]
    rows = keys.rows[active]

    def group_by_document(rows: np.ndarray, values: np.ndarray) -> pa.Array:
        return to_list_array(
            np.bincount(rows, minlength=len(docs)), values[order_by(rows)]
        )

    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "cost": cost,
            "seats": Texts.of(docs["text"]).sizes // _BYTES_PER_TILE_SLOT + 1,
            "text": docs["text"].take(pa.array(np.arange(len(docs)), mask=cost == 0)),
            "probes": group_by_document(
                np.concatenate([rows[probe_exact], rows[probe_near]]),
                np.concatenate([list_ids[probe_exact], list_ids[probe_near] ^ 1]),
            ),
            "postings": group_by_document(
                rows[has_exact | has_near], list_ids[has_exact | has_near]
            ),
        }
    )


def _verified_links(
    candidates: DataFrame, scheme: _SignatureScheme, tile_documents: int
) -> DataFrame:
    """Return (``doc_id``, ``root``) links with the same components as all similar pairs."""

    def verify(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(candidates.select("doc_id", "text"), "doc_id").groupBy(
            "tile"
        )
        links = tiles.applyInArrow(
            lambda tile: scheme.link_tile(tile), "doc_id long, root long"
        )
        return settle(links.hint("rebalance"), "links")

    def salt_groups(members: DataFrame, key: str) -> DataFrame:
        n_slices = F.least(F.ceil(F.sum("seats") / tile_documents), F.count("*"))
        joined = join_summary(
            members, members.groupBy(key).agg(n_slices.alias("slices")), [key]
        )
        return joined.withColumn("slice", F.pmod(F.xxhash64("doc_id", key), "slices"))

    # The set with the highest probe cost has the least unique content, so it is the most central.
    hubs = (
        candidates.select(
            F.explode("postings").alias("list"), F.struct("cost", "doc_id").alias("hub")
        )
        .groupBy("list")
        .agg(F.max("hub").alias("hub"))
    )
    doc_hubs = (
        join_summary(
            candidates.select("doc_id", F.explode("probes").alias("list")),
            hubs,
            ["list"],
        )
        .groupBy("doc_id")
        .agg(F.max("hub").alias("hub"))
    )
    clusters = candidates.join(doc_hubs, "doc_id", "left").selectExpr(
        "doc_id", "seats", "greatest(hub, struct(cost, doc_id)).doc_id AS hub"
    )
    clusters = settle(clusters, "families")
    non_hubs = salt_groups(clusters.filter("doc_id != hub"), "hub").select(
        "doc_id", "hub", "slice"
    )
    hub_replicas = non_hubs.selectExpr("hub AS doc_id", "hub", "slice").distinct()
    hub_links = verify(
        non_hubs.union(hub_replicas).selectExpr(
            "doc_id", "xxhash64(hub, slice) AS tile", "doc_id = hub AS is_hub"
        )
    )

    # ``party`` identifies a group known to be connected: a hub and the documents linked to it, or
    # a single document that did not link to its hub.
    hub_groups = hub_links.selectExpr(
        "doc_id", "root AS hub", "root AS party"
    ).distinct()
    entries = (
        clusters.join(hub_groups, ["doc_id", "hub"], "left")
        .join(candidates.select("doc_id", "probes", "postings"), "doc_id")
        .selectExpr(
            "doc_id",
            "seats",
            "coalesce(party, doc_id) AS party",
            "stack(2, true, probes, false, postings) AS (is_probe, lists)",
        )
        .withColumn("list", F.explode("lists"))
        .drop("lists")
    )
    unresolved = settle(_filter_multi_group_lists(entries), "contested")
    # Bucket documents by the largest group in their longest posting list, since those that share
    # it mostly have the same candidates.
    buckets = unresolved.groupBy("doc_id", "seats").agg(
        F.max(F.struct("length", "leader", "leads")).dropFields("length").alias("crowd")
    )
    buckets = salt_groups(buckets, "crowd").selectExpr(
        "doc_id", "xxhash64(crowd, slice) AS bench"
    )
    return hub_links.union(
        verify(_assign_candidate_tiles(unresolved.join(buckets, "doc_id")))
    )


def _filter_multi_group_lists(entries: DataFrame) -> DataFrame:
    """Keep the entries of probed posting lists that span multiple groups. Add the list's
    ``length``, its largest group (``leader``) and whether the entry belongs to it (``leads``).
    """
    list_stats = (
        entries.groupBy("list", "party")
        .agg(F.count("*").alias("entries"), F.bool_or("is_probe").alias("is_probed"))
        .groupBy("list")
        .agg(
            F.sum("entries").alias("length"),
            F.max(F.struct("entries", "party"))["party"].alias("leader"),
            (F.bool_or("is_probed") & (F.count("*") > 1)).alias("is_contested"),
        )
    )
    joined = join_summary(
        entries, list_stats.filter("is_contested").drop("is_contested"), ["list"]
    )
    return joined.withColumn("leads", F.expr("party = leader"))


def _assign_candidate_tiles(entries: DataFrame) -> DataFrame:
    """Assign each document to one tile per bucket (``bench``) in which it has a candidate.

    A posting list's largest group is paired only with the other groups in that list, so the work
    is never quadratic in its size.
    """
    candidate_buckets = (
        entries.selectExpr(
            "list",
            "NOT is_probe AS is_probe",
            "explode(if(leads, array(false), array(false, true))) AS leads",
            "bench",
        )
        .groupBy("list", "is_probe", "leads")
        .agg(F.sort_array(F.collect_set("bench")).alias("benches"))
    )
    return (
        join_summary(entries, candidate_buckets, ["list", "is_probe", "leads"])
        .groupBy("doc_id", "bench")
        .agg(F.array_distinct(F.flatten(F.collect_set("benches"))).alias("benches"))
        .withColumn("other", F.explode("benches"))
        .selectExpr(
            "doc_id",
            "xxhash64(least(bench, other), greatest(bench, other)) AS tile",
            "false AS is_hub",
        )
    )
