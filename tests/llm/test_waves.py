"""Test inner-product and document search with queries batched into multiple waves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolscope.llm import best_position, maxscore, term_index
from poolscope.llm.ranking import search_in_waves
from tests.llm.corpora import TextGenerator, make_documents_df
from tests.support.compare import collect_sorted_tuples


def test_every_block_is_in_exactly_one_bounded_wave(spark):
    def search(wave):
        return spark.range(wave.start, wave.stop, 1, 1).withColumn(
            "first", F.lit(wave.start)
        )

    assert collect_sorted_tuples(search_in_waves(search, 7, 3)) == [
        (block, block // 3 * 3) for block in range(7)
    ]
    with pytest.raises(ValueError, match="blocks_per_wave"):
        search_in_waves(search, 7, 0)


@pytest.mark.parametrize("count", [1, 4, 5, 70])
def test_replicate_rows_produces_all_replicas_with_bounded_rows_per_task(spark, count):
    replicated_df = maxscore.replicate_rows(
        spark.range(0, 2, 1, 1).toDF("part"), 2, count, at_once=4
    )
    rows = collect_sorted_tuples(
        replicated_df.withColumn("task", F.spark_partition_id())
    )
    assert [row[:2] for row in rows] == [
        (part, replica) for part in (0, 1) for replica in range(count)
    ]
    assert np.bincount([task for *_, task in rows]).max() <= 20


def test_inner_products_in_waves_match_brute_force(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (60, 5))
    vectors = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id long, vector array<long>"
    )
    actual_df = maxscore.top_inner_products(
        vectors, vectors, 3, tile_components=150, blocks_per_wave=2
    )
    expected = [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in enumerate(matrix @ matrix.T)
        for rank, vec_id in enumerate(np.argsort(-scores, kind="stable")[:3], 1)
    ]
    assert (
        collect_sorted_tuples(actual_df, "query_id", "rank", "vec_id", "score")
        == expected
    )


def test_document_ranking_is_independent_of_wave_size(spark):
    generator = TextGenerator(2)
    docs = make_documents_df(spark, [generator.text(12) for _ in range(40)])
    index = term_index.build_index(docs)
    queries_df = docs.withColumnRenamed("doc_id", "query_id")
    single_wave_rows = collect_sorted_tuples(best_position.search(index, queries_df, 3))
    assert {row[0] for row in single_wave_rows} == set(range(40))
    multi_wave_df = best_position.search(
        index, queries_df, 3, block_terms=100, blocks_per_wave=2
    )
    assert collect_sorted_tuples(multi_wave_df) == single_wave_rows
