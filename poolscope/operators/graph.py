"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.runtime import in_few_files, materialize, ship_with_udfs

ship_with_udfs(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` of ``edges`` (endpoints ``a`` and ``b``).

    Two nodes share a label if and only if they are connected. The label is a node of the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). Each iteration merges every node into the lowest-hash node it is known to
    be connected to. The graph shrinks by a constant factor each time, so even a long chain takes a
    logarithmic number of iterations, and a high-degree node emits only one row per batch of edges.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    label_mappings = []
    for seed in count():
        hashed = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
        )
        candidates = hashed.mapInPandas(
            _label_local_components, f"node {node_type}, label {node_type}, hash bigint"
        )
        min_labels = candidates.groupBy("node").agg(
            F.min_by("label", "hash").alias("label")
        )
        mapping = materialize(in_few_files(min_labels), "merge")
        label_mappings.append(mapping)
        relabelled = (
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        )
        edges = materialize(in_few_files(relabelled.distinct()), "edges")
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(
            labels.toDF("label", "later"), "label", "left"
        ).selectExpr("node", "coalesce(later, label) AS label")
    return labels


def _label_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the lowest-hash node connected to it within its batch of edges."""
    for batch in batches:
        hashes = pd.concat(
            [batch.set_index(endpoint)[f"hash_{endpoint}"] for endpoint in "ab"]
        )
        hashes = hashes[~hashes.index.duplicated()].sort_values()
        nodes = hashes.index
        a, b = (nodes.get_indexer(batch[endpoint]) for endpoint in "ab")
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame(
            {"node": nodes, "label": nodes[root], "hash": hashes.to_numpy()[root]}
        )
