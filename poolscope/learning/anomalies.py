"""Anomaly scores for each pool's changes between consecutive snapshots.

Baselines are fitted at two levels. Each pool has its own median and spread for every signal,
estimated from quantiles so that outliers do not inflate them. The correlation between signals is
estimated across all pools: reserves normally move in opposite directions as the price changes.
The score is the Mahalanobis distance under that model. Z-scores are ``asinh``-transformed first,
since they have heavy tails: the liquidity of a thin pool routinely jumps by orders of magnitude.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from poolscope.analytics.markets import fee_share, with_fee_income
from poolscope.functions.times import seconds_between
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, STATE_KEY
from poolscope.operators.running import global_rank
from poolscope.operators.snapshots import history_window
from poolscope.runtime import literal_frame, materialize
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

POOL_BASELINES = "pool_norms"
GLOBAL_BASELINES = "overall_norms"
SIGNAL_WEIGHTS = "signal_weights"

SIGNALS = (
    "price_move",
    "reserve_a_move",
    "reserve_b_move",
    "liquidity_move",
    "fee_yield",
)

# Each pool's spread is shrunk towards the global spread, weighted as this many observations.
PRIOR_MOVES = 8
MIN_SPREAD = 1e-6
# Added to the covariance diagonal so that nearly collinear signals do not inflate the score.
RIDGE = 0.25
# Interdecile and interquartile ranges of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_QUARTILE_RANGE = 1.349


def pool_moves(raw: TableSource) -> DataFrame:
    """Compute ``SIGNALS`` for each pool state with a previous snapshot; null for invalid values.

    Moves are log ratios. ``fee_yield`` is the square root of hourly fee income as a fraction of
    the reserves.
    """
    fields = (
        "sqrt_price",
        "reserve_a",
        "reserve_b",
        "liquidity",
        "fee_growth_a",
        "fee_growth_b",
    )
    window = history_window(POOL_KEY)

    def log_ratio(name: str) -> Column:
        return F.log1p(name) - F.log1p(F.lag(name).over(window))

    hours = seconds_between("previous_timestamp", TIMESTAMP_COL).cast("double") / 3600
    signals = (
        log_ratio("sqrt_price") * 2,
        log_ratio("reserve_a"),
        log_ratio("reserve_b"),
        log_ratio("liquidity"),
        F.sqrt(fee_share() / hours),
    )
    return (
        with_fee_income(unified.pool_states(raw, *fields))
        .select(
            *STATE_KEY,
            "previous_timestamp",
            *(s.alias(n) for s, n in zip(signals, SIGNALS)),
        )
        .filter("previous_timestamp IS NOT NULL")
    )


def fit_baselines(moves: DataFrame, store: Store) -> None:
    """Fit the baselines and the signals' inverse covariance matrix, and save them to ``store``."""
    pairs = list(product(SIGNALS, SIGNALS))
    with store.writing() as version:
        global_stats = version.write(
            GLOBAL_BASELINES, _compute_global_baselines(moves)
        ).first()
        pool_stats = version.write(
            POOL_BASELINES, _compute_pool_baselines(moves, global_stats)
        )
        moment_exprs = (f"coalesce(avg(z_{a} * z_{b}), 0D)" for a, b in pairs)
        moments = (
            _with_z_scores(moves, pool_stats, global_stats)
            .selectExpr(*moment_exprs)
            .first()
        )
        covariance = np.reshape(moments, (len(SIGNALS), -1)) + RIDGE * np.eye(
            len(SIGNALS)
        )
        weights = [
            {"first": a, "second": b, "weight": weight}
            for (a, b), weight in zip(pairs, np.linalg.inv(covariance).ravel())
        ]
        ddl = "first string, second string, weight double"
        version.write(SIGNAL_WEIGHTS, literal_frame(store.spark, weights, ddl))


def score_moves(moves: DataFrame, store: Store) -> DataFrame:
    """Add ``score`` and ``leading_signal``; unseen pools fall back to the global baselines."""
    weights = store.current(SIGNAL_WEIGHTS).take(len(SIGNALS) ** 2)
    squared_distance = " + ".join(
        f"{weight!r}D * z_{a} * z_{b}" for a, b, weight in weights
    )
    magnitudes = ", ".join(
        f"struct(abs(z_{s}) AS size, '{s}' AS signal)" for s in SIGNALS
    )
    baselines = store.current(POOL_BASELINES), store.current(GLOBAL_BASELINES).first()
    return _with_z_scores(moves, *baselines).selectExpr(
        *moves.columns,
        f"greatest({magnitudes}).signal AS leading_signal",
        f"sqrt(greatest({squared_distance}, 0D)) AS score",
    )


def pool_anomaly_scores(raw: TableSource, store: Store) -> DataFrame:
    """Fit baselines on the history and score it; ``anomaly_rank`` 1 is the most anomalous move."""
    moves = materialize(pool_moves(raw), "moves")
    fit_baselines(moves, store)
    order = [F.desc("score"), *map(F.asc, STATE_KEY)]
    return global_rank(score_moves(moves, store), order, "anomaly_rank")


def _quantile(signal: str, probability: float) -> Column:
    probabilities = [0.1, 0.25, 0.5, 0.75, 0.9]
    return F.percentile_approx(signal, probabilities)[probabilities.index(probability)]


def _compute_global_baselines(moves: DataFrame) -> DataFrame:
    def estimate_spread(signal: str) -> Column:
        spread = (_quantile(signal, 0.9) - _quantile(signal, 0.1)) / _DECILE_RANGE
        return F.greatest(spread, F.lit(MIN_SPREAD))

    return moves.agg(
        *(_quantile(signal, 0.5).alias(f"typical_{signal}") for signal in SIGNALS),
        *(estimate_spread(signal).alias(f"spread_{signal}") for signal in SIGNALS),
    )


def _compute_pool_baselines(moves: DataFrame, global_stats: Row) -> DataFrame:
    """Compute per-pool medians and spreads, with less shrinkage for larger samples. Spreads use
    the IQR, since the outer deciles of a small sample are its extremes and would mask anomalies.
    """

    def estimate_spread(signal: str) -> Column:
        spread = (_quantile(signal, 0.75) - _quantile(signal, 0.25)) / _QUARTILE_RANGE
        weight = F.count(signal) / (F.count(signal) + PRIOR_MOVES)
        return (
            weight * F.nvl(spread, F.lit(0.0))
            + (1 - weight) * global_stats[f"spread_{signal}"]
        )

    return moves.groupBy(*POOL_KEY).agg(
        *(_quantile(signal, 0.5).alias(f"typical_{signal}") for signal in SIGNALS),
        *(estimate_spread(signal).alias(f"spread_{signal}") for signal in SIGNALS),
    )


def _with_z_scores(
    moves: DataFrame, pool_stats: DataFrame, global_stats: Row
) -> DataFrame:
    defaults = {name: value or 0.0 for name, value in global_stats.asDict().items()}
    with_baselines = moves.join(pool_stats, POOL_KEY, "left").fillna(defaults)
    return with_baselines.selectExpr(
        *moves.columns,
        *(
            f"coalesce(asinh(({s} - typical_{s}) / spread_{s}), 0D) AS z_{s}"
            for s in SIGNALS
        ),
    )
