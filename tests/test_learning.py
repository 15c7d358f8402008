"""Tests for ML model accuracy on holdout data and for model persistence."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from poolscope.definitions import definition
from poolscope.learning import anomalies, closing, queries, styles, volume
from poolscope.learning.artifacts import QUALITY, load_model
from poolscope.sources.store import Store
from poolscope.sources.tables import ParquetTableSource
from poolscope.venues import TIMESTAMP_COL
from tests.support.compare import collect_dicts, run_sql, collect_sorted_tuples
from tests.support.records import (
    T1,
    T2,
    T3,
    InMemoryRawTables,
    orca_pool,
    orca_position,
    raydium_pool,
)


def test_close_model_meets_holdout_auc_threshold(spark, large_sample_dir, tmp_path):
    scored = collect_dicts(
        queries.position_close_model(spark, large_sample_dir, str(tmp_path))
    )

    history = run_sql(definition("all_positions"), large_sample_dir).to_pylist()
    labels = {}
    for venue in ("orca", "raydium"):
        timestamps = sorted({row["ts"] for row in history if row["venue"] == venue})[
            -2:
        ]
        before, after = (
            [r for r in history if (r["venue"], r["ts"]) == (venue, t)]
            for t in timestamps
        )
        position_ids, pools = (
            {row[name] for row in after} for name in ("position_id", "pool")
        )
        labels |= {
            (venue, r["position_id"]): r["position_id"] not in position_ids
            for r in before
            if r["pool"] in pools
        }
    assert {
        (row["venue"], row["position_id"]): row["closed"] for row in scored
    } == labels

    closed_scores, open_scores = (
        np.array([r["probability"] for r in scored if r["closed"] is label])
        for label in (True, False)
    )
    auc = (np.sign(closed_scores[:, None] - open_scores).mean() + 1) / 2
    assert len(closed_scores) >= 50 and auc >= 0.68
    store = Store(spark, tmp_path)
    assert store.current(QUALITY).first()["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )

    unseen_raw = InMemoryRawTables(
        spark, orca_positions_raw=[orca_position("x", "unknown", T1, liquidity="abc")]
    )
    predictions_df = closing.score_positions(
        load_model(store), closing.position_features(unseen_raw)
    )
    assert 0 < predictions_df.first()["probability"] < 1


def test_latest_snapshot_does_not_leak_into_close_model(spark, tmp_path):
    def predict_probabilities(open_position_ids: str) -> list[float]:
        snapshots = {T1: "abcde", T2: "abcd", T3: open_position_ids}
        rows = [
            orca_position(n, "p", ts, liquidity=ord(n) - 96)
            for ts in snapshots
            for n in snapshots[ts]
        ]
        store = Store(spark, tmp_path / open_position_ids)
        scored_df = closing.train_close_model(
            InMemoryRawTables(spark, orca_positions_raw=rows), store
        )
        return [
            probability
            for _, probability in collect_sorted_tuples(
                scored_df, "position_id", "probability"
            )
        ]

    assert predict_probabilities("ab") == pytest.approx(predict_probabilities("d"))


def test_style_clusters_meet_explained_variance_threshold(spark, sample_dir, tmp_path):
    clusters_df = queries.position_style_clusters(spark, sample_dir, str(tmp_path))
    pdf = clusters_df.toPandas()
    scaled = (pdf[styles.FEATURES] - pdf[styles.FEATURES].mean()) / pdf[
        styles.FEATURES
    ].std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(pdf["cluster"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf["cluster"]) == set(range(5))
    assert inertia <= 0.55 * (scaled**2).to_numpy().sum()
    assert pdf["placement"].between(0, 1).all()

    rescored_df = load_model(Store(spark, tmp_path)).transform(
        styles.style_features(ParquetTableSource(spark, sample_dir))
    )
    assert collect_sorted_tuples(
        rescored_df, "position_id", "cluster"
    ) == collect_sorted_tuples(clusters_df, "position_id", "cluster")


def test_volume_forecast_outperforms_last_rate_baseline(
    spark, large_sample_dir, tmp_path
):
    pdf = queries.swap_volume_forecast(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    rmsle = [
        math.sqrt(
            ((np.log1p(pdf[prediction_col]) - np.log1p(pdf["actual"])) ** 2).mean()
        )
        for prediction_col in ("predicted", "last_rate")
    ]
    assert len(pdf) >= 100 and rmsle[0] < rmsle[1]
    assert np.isfinite(pdf["predicted"]).all() and (pdf["predicted"] >= 0).all()
    assert collect_sorted_tuples(Store(spark, tmp_path).current(QUALITY)) == [
        pytest.approx((len(pdf), *rmsle))
    ]


def test_volume_rates_skip_malformed_and_stale_readings(spark, tmp_path):
    def run_forecast(last_reading: int) -> list[tuple]:
        readings = {
            "p": [0, 10, 30, 20, 50, "abc", last_reading],
            "young": [None] * 3 + [1, 2, 3, 4],
        }
        rows = [
            raydium_pool(
                pool, f"2025-05-01 0{hour}:00:00", swapInAmountToken0=str(reading)
            )
            for pool in readings
            for hour, reading in enumerate(readings[pool])
        ]
        raw = InMemoryRawTables(spark, raydium_pools_raw=rows * 2)
        return collect_sorted_tuples(
            volume.train_volume_forecast(
                raw, Store(spark, tmp_path / str(last_reading))
            )
        )

    (low_volume,), (high_volume,) = run_forecast(150), run_forecast(9050)
    assert (low_volume[:3], high_volume[:3]) == (("p", 50, 20), ("p", 4500, 20))
    assert low_volume[3] == pytest.approx(high_volume[3])


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng, rows = random.Random(2), []
    for pool_index in range(30):
        sqrt_price = 2.0**64
        reserve = 1e12
        liquidity = 1e15
        for hour in range(16):
            sqrt_price *= (
                1.3 if (pool_index, hour) == (3, 9) else math.exp(rng.gauss(0, 0.004))
            )
            reserve *= (
                0.1 if (pool_index, hour) == (7, 4) else math.exp(rng.gauss(0, 0.01))
            )
            liquidity *= (
                9 if (pool_index, hour) == (20, 12) else math.exp(rng.gauss(0, 0.02))
            )
            state = {
                "sqrt_price": str(int(sqrt_price)),
                "liquidity": str(int(liquidity)),
            }
            reserves = (int(reserve), None)
            rows.append(
                orca_pool(
                    f"p{pool_index}", f"2025-05-01 {hour:02}:00:00", reserves, **state
                )
            )
    scores_df = anomalies.pool_anomaly_scores(
        InMemoryRawTables(spark, orca_pools_raw=rows), Store(spark, tmp_path)
    )
    top_df = scores_df.where("anomaly_rank <= 3").select(
        "pool", F.hour(TIMESTAMP_COL), "leading_signal"
    )
    assert collect_sorted_tuples(top_df) == [
        ("p20", 12, "liquidity_move"),
        ("p3", 9, "price_move"),
        ("p7", 4, "reserve_a_move"),
    ]
    assert scores_df.where("score >= 0 AND NOT isnan(score)").count() == 30 * 15

    unseen_pool_rows = [
        orca_pool("new", T1),
        orca_pool("new", T2, sqrt_price=str(2**65)),
    ]
    moves_df = anomalies.pool_moves(
        InMemoryRawTables(spark, orca_pools_raw=unseen_pool_rows)
    )
    (scored,) = collect_dicts(anomalies.score_moves(moves_df, Store(spark, tmp_path)))
    assert scored["leading_signal"] == "price_move" and scored["score"] > 4


def test_style_model_is_saved_for_identical_positions(spark, tmp_path):
    positions = [orca_position(name, "p", T1) for name in "xy"]
    raw = InMemoryRawTables(
        spark, orca_pools_raw=[orca_pool("p", T1)], orca_positions_raw=positions
    )
    store = Store(spark, tmp_path)
    styles.cluster_position_styles(raw, store)
    rescored_df = load_model(store).transform(styles.style_features(raw))
    assert collect_sorted_tuples(rescored_df, "cluster") == [(0,), (0,)]
    assert collect_sorted_tuples(store.current(styles.CENTRES)) == [(0, [0, 0, 0])]


@pytest.mark.parametrize(
    "query",
    [
        queries.position_close_model,
        queries.position_style_clusters,
        queries.swap_volume_forecast,
        queries.pool_anomaly_scores,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (closing.train_close_model, 2),
        (styles.cluster_position_styles, 2),
        (volume.train_volume_forecast, 0),
        (anomalies.pool_anomaly_scores, 1),
    ],
)
def test_jobs_handle_zero_variance_history(spark, tmp_path, job, rows):
    raw = InMemoryRawTables(
        spark,
        orca_pools_raw=[orca_pool("p", T1), orca_pool("p", T2)],
        orca_positions_raw=[
            orca_position(name, "p", ts) for name in "xy" for ts in (T1, T2)
        ],
        raydium_pools_raw=[raydium_pool("r", T1)],
    )
    assert len(collect_dicts(job(raw, Store(spark, tmp_path)))) == rows


def test_close_model_scores_in_session_with_observed_metrics(spark, sample_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored = collect_dicts(queries.position_close_model(spark, sample_dir))
    assert scored and all(0 <= row["probability"] <= 1 for row in scored)
