"""Near-duplicate detection for embeddings, using a k-NN graph refined by NN-descent.

NN-descent (Dong, Charikar and Li, WWW 2011) improves every vector's neighbour list by comparing
the neighbours and reverse neighbours of each vector pairwise, whenever one of them is new. Lists
are initialized from the leaves of random projection trees. Both leaves and neighbourhoods act as
candidate buckets, identified by the ``circle`` column.

A *link* is a pair whose cosine similarity reaches the threshold. A neighbour list that fills up
with links doubles its capacity, up to a limit. Connected components in which a list reaches that
limit are *crowded*, and their links are counted exactly by tiled pairwise comparison. All other
pairs in a leaf are compared regardless of its size.

Recall is audited against a brute-force search on a sample. NN-descent can miss an isolated pair
that is not reachable through any neighbour, so the search adds trees and reruns NN-descent until
the audit confirms the target recall. If links are too rare for the sample to confirm it, trees are
added until the forest alone ensures the target.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    label_components,
    iter_groups,
    numbers,
    find_runs,
    mix64,
)
from poolscope.llm.frames import settle, find_connected_components
from poolscope.operators.joins import join_summary
from poolscope.runtime import union_all

_ROWS_PER_BATCH = 20_000
_MAX_CELLS_PER_BATCH = 1 << 21
_FOREST_GROWTH = 4
# Rule of three: the 95% upper confidence bound on expected misses when a sample shows none.
_UNSEEN_MISSES = 3
_PROPOSALS_DDL = "vec_id long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the near-duplicate search.

    Neighbour lists start with a capacity of ``neighbours``, are initialized from ``first_trees``
    trees, and can grow to ``max_neighbours``. A task compares at most about twice ``leaf_size``
    vectors at a time. The audit broadcasts a sample of ``audit_queries`` vectors. The search is
    retried while their recall, overall or outside crowded components, is below ``min_recall``.
    The job fails if the target is still not met after ``max_attempts`` attempts in total.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 32
    leaf_size: int = 512
    audit_queries: int = 2_000
    min_recall: float = 0.99
    max_attempts: int = 8
    seed: int = 0
    # One NN-descent iteration shuffles as much data as this many trees, so fewer save nothing.
    first_trees: int = 16

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.neighbours <= self.max_neighbours):
            raise ValueError(
                "threshold must be in (0, 1] and neighbours from 1 to max_neighbours"
            )
        if min(self.first_trees, self.max_attempts) < 1:
            raise ValueError("first_trees and max_attempts must be at least 1")

    def forest(self, n_vectors: int) -> tuple[int, int]:
        """Return the tree depth and tree count that meet the recall target at the threshold."""
        depth = max(0, math.ceil(math.log2(max(n_vectors, 1) / self.leaf_size)))
        split_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** depth
        max_miss_rate = max(1 - self.min_recall, 1e-4) / 2
        return depth, (
            math.ceil(math.log(max_miss_rate) / math.log(split_prob))
            if split_prob
            else 1
        )


class NearDuplicates(NamedTuple):
    """Result of a near-duplicate search.

    ``groups``: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.
    ``links``: ``vec_id``, ``other`` and ``cosine`` for each link, in both directions. For vectors
    with over ``max_neighbours`` links, only the nearest are listed; ``n_links`` counts them all.
    ``recall``: the mean fraction of true links found per audited vector.
    ``uncrowded_recall``: recall outside crowded components, whose links are counted exactly.
    ``listed_by``: links added to the neighbour lists per stage (``trees``, ``descent``, ``tiles``).
    """

    groups: DataFrame
    links: DataFrame
    recall: float
    uncrowded_recall: float
    listed_by: Counter[str]
    n_trees: int


def find_near_duplicates(
    embeddings: DataFrame, settings: NNDescentConfig = NNDescentConfig()
) -> NearDuplicates:
    """Link ``embedding`` arrays whose double-precision cosine similarity reaches the threshold.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, get no
    links, and vectors of different dimensions never link. Rows with a null ``vec_id`` are dropped,
    and duplicate IDs are resolved by keeping the maximum vector. Other columns are ignored. Ties
    in similarity are broken deterministically, and empty input produces empty output.
    """
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    all_vectors = settle(
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.when(F.expr(is_valid), F.col("embedding"))).alias("embedding")),
        "vectors",
    )
    search = _SearchState(all_vectors.where("embedding IS NOT NULL"), settings)
    for attempt in range(settings.max_attempts):
        search.grow(forests=attempt + 1, stop_early=attempt == 0)
        search.complete_circles()
        groups = all_vectors.join(search.groups(), "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        groups = settle(
            groups.withColumn("kept", F.expr("vec_id = component_id")), "groups"
        )
        recall, uncrowded_recall = search.audit(groups)
        if min(recall, uncrowded_recall) >= settings.min_recall:
            search_stats = search.listed_by, search.n_trees
            return NearDuplicates(
                groups, search.links(), recall, uncrowded_recall, *search_stats
            )
    raise RuntimeError(
        f"after {settings.max_attempts} attempts the recall is {recall:.3f}, and {uncrowded_recall:.3f} "
        f"outside crowds; {settings.min_recall} was asked for"
    )


class _SearchState:
    """Search state carried between iterations, backed by materialized tables.

    ``graph`` holds each vector's neighbour list, its link count, and the similarity a new candidate
    must exceed (``floor``). ``bridges`` holds edges between vectors known to be connected, even if
    no neighbour list had room for them. ``dealt`` holds oversized buckets that were split and are
    only partially compared so far. ``members`` maps each linked vector to its component, with a
    ``centre_id`` if the component is crowded. ``descended`` is the input graph of the most recent
    NN-descent iteration.
    """

    def __init__(self, vectors: DataFrame, settings: NNDescentConfig):
        self.vectors, self.settings = vectors, settings
        self.count = vectors.count()
        sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(settings.seed)))
        self.sample = vectors.sparkSession.sparkContext.broadcast(
            sample.limit(settings.audit_queries).toArrow()
        )
        self.graph = vectors.selectExpr(
            "vec_id",
            "cast(array() AS array<struct<cosine: double, other: long>>) AS list",
            "0 AS n_listed",
            "-2D AS floor",
        ).limit(0)
        self.bridges = vectors.selectExpr("vec_id", "vec_id AS other").limit(0)
        self.descended: DataFrame | None = None
        self.n_trees, self.listed_by = 0, Counter()
        self.dealt: list[DataFrame] = []
        self.members: DataFrame | None = None

    def links(self) -> DataFrame:
        edges = self._listed().where(F.col("cosine") >= self.settings.threshold)
        symmetric_edges = edges.union(edges.select("other", "vec_id", "cosine"))
        return symmetric_edges.groupBy("vec_id", "other").agg(
            F.max("cosine").alias("cosine")
        )

    def grow(self, forests: int, stop_early: bool) -> None:
        """Add trees in growing batches, up to ``forests`` forests; run NN-descent after each."""
        depth, trees_per_forest = self.settings.forest(self.count)
        while (remaining_trees := forests * trees_per_forest - self.n_trees) > 0:
            if stop_early and self.n_trees and self._is_vouched_for():
                return
            batch_size = (
                _FOREST_GROWTH - 1
            ) * self.n_trees or self.settings.first_trees
            self.plant_trees(depth, min(batch_size, remaining_trees))
            self.descend()

    def plant_trees(self, depth: int, n_trees: int) -> None:
        """Build new trees to fill neighbour lists with spare capacity; full lists take only links."""
        seed = (self.settings.seed, self.n_trees)
        sample = self.sample
        leaves = self.vectors.mapInArrow(
            lambda batches: _assign_leaves(batches, sample, seed, depth, n_trees),
            "vec_id long, circle long",
        )
        below_threshold = F.lit(math.nextafter(self.settings.threshold, 0))
        raised_floor = F.when(
            F.col("floor") > -2, F.greatest("floor", below_threshold)
        ).otherwise(-2.0)
        vectors = self._with_floors().withColumn("floor", raised_floor)
        self._accept(
            self._introduce(settle(leaves, "leaves", bulky=True), vectors, n_trees),
            "trees",
        )
        self.n_trees += n_trees

    def descend(self) -> None:
        """Run NN-descent until an iteration increases the link count by at most 0.1%."""
        prev_total = -1
        while (
            self.graph is not self.descended
            and self.listed_by.total() > 1.001 * prev_total
        ):
            prev_total = self.listed_by.total()
            buckets = settle(self._changed_circles(), "circles")
            self.descended = self.graph
            proposals = self._introduce(
                buckets, self._with_floors(), 2 * self.settings.neighbours
            )
            self._accept(proposals, "descent")

    def complete_circles(self) -> None:
        """Compare the pairs skipped when oversized buckets were split, and set ``members``.

        Pairs within a bucket's largest crowded component are skipped because its links are counted
        separately. A large duplicate cluster therefore costs its size times the size of the rest of
        the bucket, rather than its size squared.
        """
        self._find_components()
        if not self.dealt:
            return
        settings = self.settings
        crowded_members = self.members.where("centre_id IS NOT NULL")
        assignments = settle(
            union_all(self.dealt).join(crowded_members, "vec_id", "left"), "circles"
        )
        self.dealt = []
        largest_components = (
            assignments.groupBy("circle", "component_id")
            .agg(F.count("component_id").alias("size"))
            .groupBy("circle")
            .agg(
                F.max(F.struct("size", "component_id"))["component_id"].alias("core_id")
            )
        )
        assignments = join_summary(
            assignments, largest_components, ["circle"]
        ).selectExpr(
            "vec_id", "circle", "coalesce(component_id = core_id, false) AS in_core"
        )
        slice_counts = _slice_counts(assignments, "circle", settings).where("outer > 0")
        assignments = join_summary(assignments, slice_counts, ["circle"]).join(
            self._with_floors(), "vec_id"
        )
        proposals = _group_into_tiles(assignments, "circle").applyInArrow(
            lambda table: _local_join(table, settings), _PROPOSALS_DDL
        )
        proposals = settle(proposals, "proposals", bulky=True)
        self._accept(proposals, "tiles")
        labels = self.members.select("vec_id", "component_id")
        edges = proposals.where("cosine IS NULL").join(labels, "vec_id", "left")
        edges = edges.join(labels.toDF("other", "other_component"), "other", "left")
        if not edges.where("coalesce(component_id != other_component, true)").isEmpty():
            self._find_components()

    def groups(self) -> DataFrame:
        """Return ``vec_id``, ``component_id`` and ``n_links`` for each vector that has a link."""
        links, members = self.links(), self.members
        exact_counts = _count_links(
            members.where("centre_id IS NOT NULL"), self.vectors, self.settings
        )
        return (
            members.join(exact_counts, "vec_id", "left")
            .join(links.groupBy("vec_id").count(), "vec_id", "left")
            .selectExpr("vec_id", "component_id", "coalesce(n_links, count) AS n_links")
        )

    def audit(self, groups: DataFrame) -> tuple[float, float]:
        """Return the mean recall of sampled vectors with true links, both overall and excluding
        crowded components, which can mask misses elsewhere. Each is 1 if no vectors qualify.
        """
        recall = F.least(F.col("n_links") / F.col("n_true"), F.lit(1.0))
        recall_cols = recall, F.when(F.col("centre_id").isNull(), recall)
        audited = groups.join(self._truth, "vec_id").join(
            self.members, "vec_id", "left"
        )
        return tuple(
            audited.agg(*(F.nvl(F.avg(col), F.lit(1.0)) for col in recall_cols)).first()
        )

    @cached_property
    def _truth(self) -> DataFrame:
        """Brute-force ground truth (``vec_id``, ``n_true``) for sampled vectors that have links."""
        sample = self.sample
        threshold = self.settings.threshold
        counts = self.vectors.mapInArrow(
            lambda batches: _count_exact_links(batches, sample, threshold),
            "vec_id long, n_true long",
        )
        return settle(
            counts.groupBy("vec_id").agg(F.sum("n_true").alias("n_true")), "audit"
        )

    def _is_vouched_for(self) -> bool:
        """Check if sampled vectors with under ``max_neighbours`` links confirm the recall target."""
        eligible = self._truth.where(F.col("n_true") < self.settings.max_neighbours)
        min_recall_sum = self.settings.min_recall * (
            (n_eligible := eligible.count()) + _UNSEEN_MISSES
        )
        recall_sum = self.graph.join(eligible, "vec_id").agg(
            F.expr("sum(least(n_listed / n_true, 1))")
        )
        return (
            n_eligible >= min_recall_sum
            and (recall_sum.first()[0] or 0) >= min_recall_sum
        )

    def _changed_circles(self) -> DataFrame:
        """Bucket each vector with its forward and reverse neighbours, if any of them is new."""
        edges = self.graph.selectExpr(
            "vec_id", "explode(array_append(list.other, vec_id)) AS circle"
        )
        buckets = edges.union(edges.select("circle", "vec_id")).distinct()
        if self.descended is None:
            return buckets
        prev_neighbours = self.descended.selectExpr("vec_id", "list.other AS known")
        changed_buckets = (
            self.graph.join(prev_neighbours, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "explode(array_except(list.other, nvl(known, array()))) AS other",
            )
            .selectExpr("explode(array(vec_id, other)) AS circle")
        )
        return join_summary(buckets, changed_buckets.distinct(), ["circle"])

    def _find_components(self) -> None:
        components = find_connected_components(self.bridges).withColumnRenamed(
            "node", "vec_id"
        )
        # Use the vector with the closest neighbours as the centre of each crowded component.
        centres = (
            components.join(self.graph, "vec_id")
            .where(F.col("n_listed") >= self.settings.max_neighbours)
            .groupBy("component_id")
            .agg(F.max(F.struct("floor", "vec_id"))["vec_id"].alias("centre_id"))
        )
        members = join_summary(components, centres, ["component_id"], "left")
        self.members = settle(members, "components")

    def _with_floors(self) -> DataFrame:
        floors = self.graph.select("vec_id", "floor")
        return self.vectors.join(floors, "vec_id", "left").fillna({"floor": -2.0})

    def _listed(self) -> DataFrame:
        return self.graph.select("vec_id", F.inline("list")).select(
            "vec_id", "other", "cosine"
        )

    def _introduce(
        self, buckets: DataFrame, vectors: DataFrame, buckets_per_vector: int
    ) -> DataFrame:
        """Compare ``vectors`` pairwise within each bucket and return ``_PROPOSALS_DDL`` rows.

        Oversized buckets, such as a leaf full of duplicates, are split by salting the bucket key
        and recorded for ``complete_circles``.
        """
        settings = self.settings
        n_parts = F.ceil(F.count("*") / (2 * settings.leaf_size)).alias("parts")
        oversized = settle(
            buckets.groupBy("circle").agg(n_parts).where("parts > 1"), "large"
        )
        if not oversized.isEmpty():
            bucket_id = F.xxhash64("circle", F.lit(len(self.dealt))).alias("circle")
            self.dealt.append(
                buckets.join(oversized, "circle").select("vec_id", bucket_id)
            )
        salt = F.pmod(F.xxhash64("vec_id", "circle"), F.col("parts"))
        bucketed_vectors = (
            buckets.join(oversized, "circle", "left")
            .select("vec_id", F.xxhash64("circle", salt).alias("circle"))
            .join(vectors, "vec_id")
        )
        batch_id = F.pmod(
            "circle", F.lit(self.count * buckets_per_vector // _ROWS_PER_BATCH + 1)
        )
        batches = bucketed_vectors.groupBy(batch_id)
        proposals = batches.applyInArrow(
            lambda table: _local_join(table, settings), _PROPOSALS_DDL
        )
        return settle(proposals, "proposals", bulky=True)

    def _accept(self, proposals: DataFrame, stage: str) -> None:
        """Merge ``_PROPOSALS_DDL`` rows into the connectivity edges and the neighbour lists."""
        if proposals.isEmpty():
            return
        settings = self.settings
        self.bridges = self.bridges.union(
            proposals.where("cosine IS NULL").drop("cosine")
        ).distinct()

        nearest_first = Window.partitionBy("vec_id").orderBy(
            F.desc("cosine"), F.desc("other")
        )
        doublings = F.floor(
            F.log2(F.greatest(F.col("n_listed") / settings.neighbours, F.lit(0.5)))
        )
        capacity = F.least(
            settings.neighbours * 2 ** (doublings + 1), F.lit(settings.max_neighbours)
        )
        graph = (
            proposals.where("cosine IS NOT NULL")
            .union(self._listed())
            .groupBy("vec_id", "other")
            .agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", F.row_number().over(nearest_first))
            .where(F.col("rank") <= settings.max_neighbours)
            .groupBy("vec_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("cosine", "other")), False).alias(
                    "known"
                ),
                F.count_if(F.col("cosine") >= settings.threshold).alias("n_listed"),
            )
            .withColumn("room", capacity.cast("int"))
            .selectExpr(
                "vec_id",
                "slice(known, 1, room) AS list",
                "n_listed",
                "coalesce(try_element_at(known, room).cosine, -2D) AS floor",
            )
        )
        self.graph = settle(graph, "graph")
        n_listed = self.graph.agg(F.sum("n_listed")).first()[0] or 0
        self.listed_by[stage] += n_listed - self.listed_by.total()


def _count_links(
    members: DataFrame, vectors: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Return ``vec_id`` and the exact in-component ``n_links`` for members with a ``centre_id``.

    Vectors within half the threshold angle of the centre form the *core*. They all link to each
    other, so large duplicate clusters are counted without pairwise comparison. The remaining
    vectors are compared with the whole component, using one tile per pair of slices.
    """
    threshold = settings.threshold
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def flag_core_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _matrices_by_dimension(batch["embedding"]):
                ((_, centres),) = _matrices_by_dimension(batch["centre"].take(rows))
                in_core = (
                    _cosine_similarities(matrix[:, None], centres[:, None]).ravel()
                    >= core_cosine
                )
                output_batch = batch.take(rows).drop_columns("centre")
                yield output_batch.append_column("in_core", pa.array(in_core))

    def count_tile_links(tile: pa.Table) -> pa.Table:
        ((_, matrix),) = _matrices_by_dimension(tile["embedding"])
        slice_ids = numbers(tile["slice"])
        paired_slice_ids = numbers(tile["met"])
        is_linked = (_cosine_similarities(matrix, matrix) >= threshold) & (
            paired_slice_ids[:, None] == slice_ids
        )
        np.fill_diagonal(is_linked, False)
        return pa.table({"vec_id": tile["vec_id"], "n_links": is_linked.sum(axis=1)})

    member_vectors = members.join(vectors, "vec_id")
    assignments = member_vectors.join(
        vectors.toDF("centre_id", "centre"), "centre_id"
    ).drop("centre_id")
    schema = assignments.drop("centre").withColumn("in_core", F.lit(True)).schema
    assignments = settle(
        assignments.mapInArrow(flag_core_vectors, schema).hint("rebalance"), "crowds"
    )
    assignments = join_summary(
        assignments,
        _slice_counts(assignments, "component_id", settings),
        ["component_id"],
    )
    tiles = _group_into_tiles(assignments.where("outer > 0"), "component_id")
    return (
        tiles.applyInArrow(count_tile_links, "vec_id long, n_links long")
        .union(assignments.where("in_core").selectExpr("vec_id", "n_core - 1"))
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _slice_counts(
    assignments: DataFrame, key: str, settings: NNDescentConfig
) -> DataFrame:
    """Count core vectors, core slices (``inner``) and non-core slices (``outer``) per ``key``."""
    return assignments.groupBy(key).agg(
        F.count_if("in_core").alias("n_core"),
        F.ceil(F.count_if("in_core") / settings.leaf_size).alias("inner"),
        F.ceil(F.count_if(~F.col("in_core")) / settings.leaf_size).alias("outer"),
    )


def _group_into_tiles(assignments: DataFrame, key: str) -> GroupedData:
    """Group vectors joined with ``_slice_counts`` by slice pair, skipping core-to-core pairs."""
    # Outer slices are numbered first, so core slices pair only with slice IDs below `outer`.
    tile_rows = assignments.selectExpr(
        "*",
        "if(in_core, outer, 0) + pmod(xxhash64(vec_id), if(in_core, inner, outer)) AS slice",
        "explode(sequence(0, outer - 1 + if(in_core, 0, inner))) AS met",
    ).drop("in_core", "n_core", "inner", "outer")
    return tile_rows.groupBy(key, F.least("slice", "met"), F.greatest("slice", "met"))


def _matrices_by_dimension(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a float64 matrix of the vectors for each distinct dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents
    overflow or underflow when squaring.
    """
    for dim, rows in iter_groups(numbers(pc.list_value_length(column))):
        matrix = (
            numbers(pc.list_flatten(column.take(rows)))
            .astype(np.float64)
            .reshape(-1, dim)
        )
        yield rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between the rows of two matrices or matrix stacks."""
    left_norms, right_norms = (
        np.linalg.norm(matrix, axis=-1) for matrix in (left, right)
    )
    norm_products = left_norms[..., None] * right_norms[..., None, :]
    return left @ right.swapaxes(-1, -2) / norm_products


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaves(
    batches: Iterator[pa.RecordBatch],
    sample: Broadcast,
    seed: tuple,
    depth: int,
    n_trees: int,
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to a leaf in each tree. Hyperplanes pass through the sample's mean
    direction, which keeps leaves balanced when embeddings are skewed in one direction.
    """
    sample_matrices = _matrices_by_dimension(sample.value["embedding"])
    means = {
        matrix.shape[1]: _normalize_rows(matrix).mean(axis=0)
        for _, matrix in sample_matrices
    }
    for batch in batches:
        for rows, matrix in _matrices_by_dimension(batch["embedding"]):
            dim = matrix.shape[1]
            rng = np.random.default_rng([*seed, dim])
            planes = rng.standard_normal((dim, n_trees * depth))
            sign_bits = (_normalize_rows(matrix) - means.get(dim, 0)) @ planes > 0
            paths = sign_bits.reshape(len(rows), n_trees, depth) @ (
                1 << np.arange(depth)
            )
            leaves = mix64(paths + rng.integers(1 << 62, size=n_trees)).view(np.int64)
            ids = np.repeat(numbers(batch["vec_id"])[rows], n_trees)
            yield pa.record_batch({"vec_id": ids, "circle": leaves.ravel()})


def _local_join(table: pa.Table, settings: NNDescentConfig) -> pa.Table:
    """Return ``_PROPOSALS_DDL`` rows for same-bucket candidates that improve a neighbour list.

    Rows with a null cosine are connectivity edges (``bridges``). Buckets of equal size are
    compared together as a stack of matrices.
    """
    table = table.sort_by([("circle", "ascending"), ("vec_id", "ascending")])
    proposals = [(*np.zeros((2, 0), np.int64), np.zeros(0))]
    for rows, matrix in _matrices_by_dimension(table["embedding"]):
        all_ids = numbers(table["vec_id"])[rows]
        floors = numbers(table["floor"])[rows]
        starts, sizes = find_runs(numbers(table["circle"])[rows])
        for size, buckets in iter_groups(sizes):
            for chunk in np.array_split(
                buckets, len(buckets) * size * size // _MAX_CELLS_PER_BATCH + 1
            ):
                members = starts[chunk, None] + np.arange(size)
                ids = all_ids[members]
                cosines = _cosine_similarities(matrix[members], matrix[members])
                cosines[:, np.arange(size), np.arange(size)] = -3
                is_linked = cosines >= settings.threshold

                k = min(size, settings.max_neighbours)
                top_indices = np.argpartition(cosines, -k, axis=2)[:, :, -k:]
                top_cosines = np.take_along_axis(cosines, top_indices, axis=2)
                cutoff = np.sort(top_cosines, axis=2)[
                    :, :, -min(k, settings.neighbours), None
                ]
                is_candidate = top_cosines >= np.minimum(cutoff, settings.threshold)
                bucket, src, slot = np.nonzero(
                    is_candidate & (top_cosines > floors[members][:, :, None])
                )
                dst = top_indices[bucket, src, slot]
                proposals.append(
                    (ids[bucket, src], ids[bucket, dst], top_cosines[bucket, src, slot])
                )

                roots = np.take_along_axis(ids, label_components(is_linked), axis=1)
                non_root = roots != ids
                proposals.append(
                    (ids[non_root], roots[non_root], np.full(non_root.sum(), np.nan))
                )
    ids, other_ids, cosines = map(np.concatenate, zip(*proposals))
    return pa.table(
        {
            "vec_id": ids,
            "other": other_ids,
            "cosine": pa.array(cosines, from_pandas=True),
        }
    )


def _count_exact_links(
    batches: Iterator[pa.RecordBatch], sample: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each sampled vector's links to the vectors in this partition by brute force."""
    query_ids = numbers(sample.value["vec_id"])
    sample_matrices = _matrices_by_dimension(sample.value["embedding"])
    queries_by_dim = {
        matrix.shape[1]: (rows, matrix) for rows, matrix in sample_matrices
    }
    counts = np.zeros(len(query_ids), np.int64)
    chunk_size = _MAX_CELLS_PER_BATCH // max(len(query_ids), 1) + 1
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            for rows, matrix in _matrices_by_dimension(chunk["embedding"]):
                query_rows, queries = queries_by_dim.get(
                    matrix.shape[1], (rows[:0], matrix[:0])
                )
                is_other = query_ids[query_rows, None] != numbers(chunk["vec_id"])[rows]
                counts[query_rows] += (
                    (_cosine_similarities(queries, matrix) >= threshold) & is_other
                ).sum(axis=1)
    yield pa.record_batch(
        {"vec_id": query_ids[counts > 0], "n_true": counts[counts > 0]}
    )
