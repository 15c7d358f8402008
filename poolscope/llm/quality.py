"""Text quality classifier using ordinal regression on hashed features.

In the cumulative-link model of McCullagh (1980), each text has a single score, the weighted sum of
its features, and ordered thresholds divide the score range into grades:

    P(grade > k-th grade) = logistic(score - k-th threshold)

All grades share the weights, so a rare grade borrows strength from its neighbours and the tail
probabilities can never cross.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    to_list_array,
    numbers,
    group_offsets,
    order_by,
    repeat_group_ids,
    find_runs,
    mix64,
)
from poolscope.llm.frames import drop_null_ids, deduplicate_by_id, with_computed_columns
from poolscope.llm.text import Texts

FEATURE_BITS = 18
OUTPUT_COLUMNS_DDL = (
    "score double, expected_grade double, tail_probability double, kept boolean"
)
_SPACE, _LETTER, _SYMBOL = range(3)
_BYTE_KINDS = np.uint8(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalnum()
            else _SYMBOL if byte > 32 else _SPACE
        )
        for byte in range(256)
    ]
)
_SHOUTED, _STUTTERED, _REPEATED, _CLUTTER, _LENGTH = range(5)
_FORMAT_FEATURE_OFFSET = _LENGTH + 32
# Cap on the relative frequency of a token or format feature; higher values add no information.
_MAX_TOKEN_FREQUENCY = 0.4
# Under the null hypothesis, the G statistic is about 1 per degree of freedom (grades - 1).
# A feature needs many times that to be considered relevant.
_EVIDENCE_PER_GRADE = 10


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: hashed feature weights, ascending grades and the thresholds between them."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score ``docs``, adding or replacing the columns ``score``, ``expected_grade``,
        ``tail_probability`` (of ``min_grade`` or higher) and ``kept`` (whether that probability is
        at least ``min_probability``).

        Each row is scored on its full text without a shuffle, and null text is treated as empty. A
        model fitted on no ratings returns null estimates and keeps every row. Empty input yields
        empty output. A very long text can require up to 70 times its size in task memory.
        """
        predict = partial(
            self._judge, min_grade=min_grade, min_probability=min_probability
        )
        return with_computed_columns(
            docs, ["text"], lambda: predict, OUTPUT_COLUMNS_DDL
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        table = pa.table({name: [values] for name, values in vars(self).items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        row = spark.read.parquet(path).first().asDict()
        return cls(**{name: np.array(values, float) for name, values in row.items()})

    def _judge(self, texts: pa.Array, min_grade: float, min_probability: float) -> dict:
        scores = extract_features(texts).times(self.weights)
        if not len(self.grades):
            nulls = pa.nulls(len(scores), pa.float64())
            expected = nulls
            tail = nulls
            keep = np.ones(len(scores), bool)
        else:
            tail_probs = _logistic(
                scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
            )
            expected = -np.diff(tail_probs) @ self.grades
            tail = tail_probs[:, np.searchsorted(self.grades, min_grade)]
            keep = tail >= min_probability
        return {
            "score": scores,
            "expected_grade": expected,
            "tail_probability": tail,
            "kept": keep,
        }


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
    penalty: float = 3e-5,
    word_noise: float = 3e-3,
    max_steps: int = 200,
) -> OrdinalModel:
    """Fit a model to the documents with a numeric ``grade`` in ``ratings``; higher is better.

    Training uses a sample of at most ``max_examples`` full texts and ``max_bytes`` in total,
    selected by a hash of ``doc_id``. Features are computed in Spark and collected to the driver,
    which minimises the negative log-likelihood plus an L2 term (``penalty / 2`` times the squared
    weights) in at most ``max_steps`` iterations. Features whose presence is less informative about
    the grade are penalised more; otherwise the model would overfit to the many rare words instead
    of the few predictive ones. To shrink the weights of common words, each word is also penalised
    by ``word_noise / 2`` times the sum of its squared score contributions.

    Ratings without a grade, an id or a matching document are ignored. If a document has several
    ratings, the lowest is used. Documents are deduplicated by id. If there is only one distinct
    grade, the model predicts it for every text.
    """
    spark = docs.sparkSession
    docs = drop_null_ids(docs.select("doc_id", "text"))
    grades = (
        drop_null_ids(ratings.select("doc_id", F.col("grade").cast("double")))
        .filter("NOT isnan(grade) AND grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sizes = docs.groupBy("doc_id").agg(
        F.max(F.nvl(F.octet_length("text"), F.lit(0))).alias("size")
    )
    sample = (
        grades.join(sizes.filter(F.col("size") <= max_bytes), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(numbers(sample["size"])) <= max_bytes
    ).drop_columns("size")
    levels = np.unique(numbers(sample["grade"]))
    if len(levels) < 2:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), levels, np.zeros(0))

    def featurise(texts: pa.Array) -> dict:
        counts, indexes, values = extract_features(texts)
        return {
            "indexes": to_list_array(counts, indexes),
            "values": to_list_array(counts, values),
        }

    rated = deduplicate_by_id(
        docs.join(F.broadcast(spark.createDataFrame(sample)), "doc_id")
    )
    schema = "indexes array<int>, values array<float>"
    examples = with_computed_columns(
        rated, ["text"], lambda: featurise, schema, dropped=["text"]
    )
    examples = examples.toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    matrix = Features(
        numbers(pc.list_value_length(examples["indexes"])),
        *(numbers(pc.list_flatten(examples[name])) for name in ("indexes", "values")),
    )
    labels = np.searchsorted(levels, numbers(examples["grade"]))
    # Scaling a feature down is equivalent to increasing the penalty on its weight.
    noise = word_noise * matrix.column_sums(np.ones(len(labels)), power=2)
    noise[mix64(np.arange(_FORMAT_FEATURE_OFFSET)) >> 64 - FEATURE_BITS] = 0
    scale = np.float32(
        _feature_relevance(matrix, labels) / np.sqrt(1 + noise / penalty)
    )
    scaled = scale[matrix.indexes]
    scaled *= matrix.values
    matrix = matrix._replace(values=scaled)
    weights, thresholds = _maximise_likelihood(matrix, labels, penalty, max_steps)
    return OrdinalModel(weights * scale, levels, thresholds)


class Features(NamedTuple):
    """A sparse matrix with one row per text. ``counts`` gives the entries per row (at least 1)."""

    counts: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(self.counts))
        for rows, (counts, indexes, values) in self.pieces():
            scores[rows] = np.add.reduceat(
                weights.take(indexes) * values, group_offsets(counts)[:-1]
            )
        return scores

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum each feature's values raised to ``power``, using per-row ``weights``."""
        sums = np.zeros(1 << FEATURE_BITS)
        for rows, (counts, indexes, values) in self.pieces():
            sums += np.bincount(
                indexes, weights[rows].repeat(counts) * values**power, len(sums)
            )
        return sums

    def pieces(self, batch_size: int = 1024) -> Iterator[tuple[slice, "Features"]]:
        """Yield the matrix in batches of rows to limit the size of temporary arrays."""
        offsets = group_offsets(self.counts)
        for start in range(0, len(self.counts), batch_size):
            rows = slice(start, min(start + batch_size, len(self.counts)))
            entries = slice(offsets[rows.start], offsets[rows.stop])
            yield rows, Features(
                self.counts[rows], self.indexes[entries], self.values[entries]
            )


def extract_features(column: pa.Array) -> Features:
    """Extract hashed features, each the square root of a token's relative frequency in the text.

    Tokens are lower-cased alphanumeric runs and single symbols. Format features are counted like
    tokens: runs of symbols, upper-case words, consecutive duplicate words, the log-scale text
    length, and repeated trigrams (counted in place of the trigram's last token).
    """
    texts = Texts.of(column)
    tokens = texts.lower().runs_of(_BYTE_KINDS[texts.data])
    hashes, rows = tokens.hashes(), repeat_group_ids(tokens.counts).astype(np.uint64)

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return rows << FEATURE_BITS | hashes >> 64 - FEATURE_BITS

    def pack_format_keys(rows: np.ndarray, feature_id: np.ndarray | int) -> np.ndarray:
        return pack_keys(rows.astype(np.uint64), mix64(np.atleast_1d(feature_id)))

    is_word = _BYTE_KINDS[texts.data[tokens.starts]] == _LETTER
    is_multibyte = tokens.ends - tokens.starts > 1
    is_uppercase = is_multibyte & (texts.data[tokens.ends - 1] - ord("A") < 26)
    is_symbol_run = is_multibyte & ~is_word
    word_idx = np.flatnonzero(is_word)
    duplicate_word_idx = word_idx[~run_start_mask(rows[word_idx], hashes[word_idx])]
    trigrams = (
        mix64((hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:])
        >> 32
    )
    order = order_by(trigrams)
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[2:][order] = ~run_start_mask(
        trigrams[order], rows[:-2][order], rows[2:][order]
    )
    keys = [
        pack_keys(rows, hashes)[~(is_repeated | is_symbol_run)],
        pack_format_keys(rows[is_symbol_run], _CLUTTER),
        pack_format_keys(rows[is_uppercase], _SHOUTED),
        pack_format_keys(rows[duplicate_word_idx], _STUTTERED),
        pack_format_keys(rows[is_repeated], _REPEATED),
        pack_format_keys(np.arange(len(texts)), _LENGTH + np.frexp(tokens.counts)[1]),
    ]
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(keys)
    rows, indexes = np.divmod(keys[run_starts].view(np.int64), 1 << FEATURE_BITS)
    values = np.sqrt(
        np.minimum(counts / (tokens.counts[rows] + 1), _MAX_TOKEN_FREQUENCY),
        dtype=np.float32,
    )
    return Features(np.bincount(rows), indexes.astype(np.int32), values)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _feature_relevance(matrix: Features, labels: np.ndarray) -> np.ndarray:
    """Score each feature from 0 to 1 using a G-test of its presence against the grades."""
    priors = np.bincount(labels) / len(labels)
    g_stat = 0
    doc_freq = matrix.column_sums(np.ones(len(labels)), power=0)
    for label, prior in enumerate(priors):
        observed = matrix.column_sums(labels == label, power=0)
        g_stat += (
            2
            * observed
            * np.log(np.maximum(observed, 1) / (np.maximum(doc_freq, 1) * prior))
        )
    return (g_stat / (g_stat + _EVIDENCE_PER_GRADE * (len(priors) - 1))) ** 2


def _maximise_likelihood(
    matrix: Features, labels: np.ndarray, penalty: float, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the weights and thresholds, given zero-based grade indexes as ``labels``.

    Thresholds are parameterised as the first threshold and the log of each gap to keep them sorted.
    """
    n_thresholds = labels.max()
    # Diagonal preconditioning evens out the curvature between common and rare features.
    sum_squares = matrix.column_sums(np.ones(len(labels)), power=2)
    scale = 1 / np.sqrt(
        np.r_[np.full(n_thresholds, len(labels)), sum_squares] / 100 + penalty
    )

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params = params * scale
        gaps = np.exp(np.clip(params[1:n_thresholds], -30, 30))
        return params[n_thresholds:], params[0] + np.r_[0, np.cumsum(gaps)], gaps

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds, gaps = unpack_params(params)
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        scores = matrix.times(weights)
        logit_above = scores - cutpoints[labels + 1]
        logit_below = cutpoints[labels] - scores
        interior_counts = np.bincount(labels)[1:-1]
        loss = (
            (np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)).sum()
            - interior_counts @ np.log(-np.expm1(-gaps))
            + penalty / 2 * (weights**2).sum()
        )
        prob_above = _logistic(logit_above)
        prob_below = _logistic(logit_below)
        threshold_grad = (
            np.bincount(labels, prob_below)[1:] - np.bincount(labels, prob_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        gap_grad = (
            grad_suffix_sums[1:] + interior_counts * np.exp(-gaps) / np.expm1(-gaps)
        ) * gaps
        weight_grad = matrix.column_sums(prob_above - prob_below) + penalty * weights
        return loss, np.r_[grad_suffix_sums[0], gap_grad, weight_grad] * scale

    return unpack_params(_minimise(objective, np.zeros(len(scale)), max_steps))[:2]


def _minimise(objective: Callable, params: np.ndarray, max_steps: int) -> np.ndarray:
    """Run L-BFGS with backtracking line search; ``objective`` returns the loss and its gradient."""

    def dot(left: np.ndarray, right: np.ndarray) -> float:
        return np.einsum("i,i", left, right)

    loss, gradient = objective(params)
    history: deque = deque(maxlen=8)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= history[-1][2] / dot(history[-1][1], history[-1][1])
        for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - dot(grad_delta, direction) / curvature) * step

        for _ in range(40):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss + 1e-4 * dot(gradient, direction):
                break
            direction /= 3
        else:
            break
        if (curvature := dot(direction, next_gradient - gradient)) > 0:
            history.append((direction, next_gradient - gradient, curvature))
        improvement = loss - next_loss
        params = params + direction
        loss = next_loss
        gradient = next_gradient
        if improvement < 1e-5 * loss:
            break
    return params
