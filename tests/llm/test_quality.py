"""Test the ordinal quality classifier, including its accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolscope.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    make_documents_df,
)
from tests.support.compare import collect_dicts, read_table_rows, collect_sorted_tuples


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade double")


def test_rejects_low_quality_and_toxic_held_out_documents_and_keeps_clean_ones(
    spark, large_sample_dir
):
    docs = queries.read_table(spark, large_sample_dir)
    labels = queries.read_table(spark, large_sample_dir, "labels")
    # Duplicates share a prefix, so hashing it keeps them on the same side of the train/test split.
    is_held_out = F.pmod(F.xxhash64(F.left("text", F.lit(12))), F.lit(4)) == 0
    model = queries.train_quality_model(docs.filter(~is_held_out), labels)
    scored = model.score(docs.filter(is_held_out), queries.CLEAN).join(labels, "doc_id")
    keep_rates_df = scored.groupBy("quality", "toxic").agg(
        F.avg(F.col("kept").cast("int"))
    )
    keep_rates = {
        (quality_label, toxic): rate
        for quality_label, toxic, rate in collect_sorted_tuples(keep_rates_df)
    }
    assert (
        keep_rates[1, 0] >= 0.99
        and keep_rates[1, 1] <= 0.05
        and keep_rates[0, 0] <= 0.02
    )


def test_learns_five_ordered_grades_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    generator = TextGenerator(10)
    grades = [1.0, 2.0, 3.0, 5.0, 10.0]
    texts = [
        f"{generator.text(60)}{' fine' * (doc_id % 5) ** 2}" for doc_id in range(1500)
    ]
    docs = make_documents_df(spark, texts)
    model = quality.fit(
        docs,
        make_ratings_df(
            spark, [(doc_id, grades[doc_id % 5]) for doc_id in range(1200)]
        ),
    )
    assert (np.diff(model.thresholds) > 0).all()
    model.save(spark, str(tmp_path / "model"))
    loaded = quality.OrdinalModel.load(spark, str(tmp_path / "model"))
    rows = collect_by_id(loaded.score(docs.filter("doc_id >= 1200"), min_grade=3))
    assert rows == collect_by_id(
        model.score(docs.filter("doc_id >= 1200"), min_grade=3)
    )
    assert (
        np.mean(
            [
                abs(row["expected_grade"] - grades[doc_id % 5])
                for doc_id, row in rows.items()
            ]
        )
        < 0.3
    )
    assert (
        np.mean([row["kept"] == (doc_id % 5 >= 2) for doc_id, row in rows.items()])
        > 0.98
    )


def test_fit_matches_gradient_descent_on_cumulative_link_likelihood():
    rng, penalty = np.random.default_rng(12), 2.0
    features = rng.random((300, 3), np.float32)
    ranks = np.digitize(features @ [4, -3, 1] + rng.logistic(size=300), [-0.5, 1, 2.5])

    def loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1
            + np.exp(np.r_[-np.inf, params[3:], 700] - (features @ params[:3])[:, None])
        )
        likelihoods = -np.diff(tail_probs)[np.arange(300), ranks]
        return -np.log(likelihoods).sum() + penalty / 2 * (params[:3] ** 2).sum()

    params = np.array([0, 0, 0, -1, 0, 1.0])
    for _ in range(2000):
        gradient = [
            (loss(params + step) - loss(params - step)) / 2e-5
            for step in 1e-5 * np.eye(6)
        ]
        params -= 0.005 * np.array(gradient)
    matrix = quality.Features(
        np.full(300, 3), np.tile(np.int32([0, 1, 2]), 300), features.ravel()
    )
    weights, thresholds = quality._maximise_likelihood(
        matrix, ranks, penalty, max_steps=200
    )
    fitted = np.r_[weights[:3], thresholds]
    assert (
        fitted == pytest.approx(params, abs=0.02) and loss(fitted) < loss(params) + 0.01
    )


def test_quality_grades_query_scores_every_document(spark, odd_dir):
    rows = collect_by_id(queries.quality_grades(spark, odd_dir))
    assert rows.keys() == {
        row["doc_id"] for row in read_table_rows(odd_dir, "documents")
    }
    assert all(row["kept"] == (row["tail_probability"] >= 0.5) for row in rows.values())
    toxic_ids = [
        row["doc_id"] for row in read_table_rows(odd_dir, "labels") if row["toxic"] == 1
    ]
    assert np.mean([rows[doc_id]["kept"] for doc_id in toxic_ids]) < 0.1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(11).text(100_000), "one", "one"]
    ids = [*range(len(texts) - 2), 4, None]
    docs = make_documents_df(
        spark, texts, ids, kept=["x"] * len(ids), grade=["y"] * len(ids)
    )
    ratings = [
        (0, 0.0),
        (4, 1.0),
        (4, 2.0),
        (6, 1.0),
        (7, None),
        (8, np.nan),
        (None, 7.0),
        (99, 9.0),
    ]
    model = quality.fit(docs, make_ratings_df(spark, ratings))
    assert model.grades.tolist() == [0, 1]
    rows = collect_dicts(model.score(docs, min_grade=1))
    assert len(rows) == len(ids) and all(
        0 <= row["tail_probability"] <= 1 for row in rows
    )
    assert {(row["kept"], row["grade"]) for row in rows if not row["text"]} == {
        (False, "y")
    }
    assert {row["kept"] for row in rows if row["text"] in ("one", "One")} == {True}
    assert model.score(make_documents_df(spark, []), 1).count() == 0


@pytest.mark.parametrize(
    ("rated", "verdict"),
    [
        ([], (None, None, True)),
        ([(0, 2.0)], (2.0, 1.0, True)),
        ([(0, 0.0)], (0.0, 0.0, False)),
    ],
)
def test_fit_handles_fewer_than_two_distinct_grades(spark, rated, verdict):
    docs = make_documents_df(spark, ["some text"])
    scored = quality.fit(docs, make_ratings_df(spark, rated)).score(docs, min_grade=1)
    assert collect_sorted_tuples(
        scored, "expected_grade", "tail_probability", "kept"
    ) == [verdict]
