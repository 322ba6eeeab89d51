"""Fit one strength per keyword to all within-document rankings (Bradley and Terry, 1952).

Win counts are stored in a sparse table. In each iteration, every block of keywords takes a Newton step
in its own task, and Anderson mixing over the last few iterations compensates for cross-block coupling.
Only the model parameters, one number per keyword, move between the driver and the tasks.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from keytally.execution import register_module_by_value
from keytally.operators.joins import lookup
from keytally.operators.ordering import with_running_total
from keytally.operators.pairs import count_keyword_pairs
from keytally.sources.scratch import materialize

register_module_by_value(__name__)

KEYWORDS_PER_BLOCK = 1024

_MAX_ITERATIONS = 500
_MIXING_HISTORY_SIZE = 12


def _win_loss_probabilities(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the win and loss probabilities for the given differences in log strength."""
    return 1 / (1 + np.exp(-logits)), 1 / (1 + np.exp(logits))


def _compute_block_newton_step(
    block_indices: np.ndarray,
    log_strengths: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Compute the Newton step for the log strengths at the consecutive `block_indices`, with the rest fixed."""
    gradient, variance = np.zeros((2, len(block_indices)))
    for start in range(0, len(log_strengths), KEYWORDS_PER_BLOCK):
        p_win, p_loss = _win_loss_probabilities(
            log_strengths[block_indices, None]
            - log_strengths[start : start + KEYWORDS_PER_BLOCK]
        )
        gradient += (p_loss - p_win).sum(axis=1)
        variance += 2 * (p_win * p_loss).sum(axis=1)
    coupling = 2 * np.multiply(
        *_win_loss_probabilities(
            log_strengths[block_indices, None] - log_strengths[block_indices]
        )
    )
    for batch in batches:
        rows, cols, wins, losses = (
            batch[name].to_numpy() for name in ("at", "other", "won", "lost")
        )
        p_win, p_loss = _win_loss_probabilities(
            log_strengths[rows] - log_strengths[cols]
        )
        rows = rows - block_indices[0]
        cols = cols - block_indices[0]
        pair_variance = (wins + losses) * p_win * p_loss
        np.add.at(gradient, rows, wins * p_loss - losses * p_win)
        np.add.at(variance, rows, pair_variance)
        in_block = (cols >= 0) & (cols < len(block_indices))
        np.add.at(coupling, (rows[in_block], cols[in_block]), pair_variance[in_block])
    # With a single block, a uniform shift of all log strengths is unconstrained. Adding a constant fixes it.
    return np.linalg.solve(
        np.diag(variance) - coupling + (len(block_indices) == len(log_strengths)),
        gradient,
    )


def _compute_newton_step(
    comparisons: DataFrame, log_strengths: np.ndarray
) -> np.ndarray:
    def solve_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start = key[0].as_py() * KEYWORDS_PER_BLOCK
        block_indices = np.arange(
            start, min(start + KEYWORDS_PER_BLOCK, len(log_strengths))
        )
        yield pa.record_batch(
            {
                "at": block_indices,
                "step": _compute_block_newton_step(
                    block_indices, log_strengths, batches
                ),
            }
        )

    block_steps = comparisons.groupBy("block").applyInArrow(
        solve_block, "at bigint, step double"
    )
    step = block_steps.toArrow().sort_by("at")["step"].to_numpy()
    # Damp simultaneous block updates, which overshoot because each corrects the full gap between blocks.
    return (step - step.mean()) / (1 if len(log_strengths) <= KEYWORDS_PER_BLOCK else 2)


def fit_strengths(
    comparisons: DataFrame, n_keywords: int, tolerance: float = 1e-11
) -> np.ndarray:
    """Fit strengths that sum to 1 to `(at, other, won, lost)` rows, with a prior of one win each way per pair.

    Keywords are indexed from 0. Each needs at least one row, even if it has no wins or losses.
    """
    comparisons = materialize(
        comparisons.withColumn("block", floor(col("at") / KEYWORDS_PER_BLOCK)), "games"
    )
    log_strengths = np.zeros(n_keywords)
    history = deque(maxlen=_MIXING_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = (
            _compute_newton_step(comparisons, log_strengths)
            if n_keywords
            else log_strengths
        )
        step_norm = np.abs(step).max(initial=0)
        log_strengths = log_strengths + step / max(step_norm, 1)
        if step_norm < tolerance:
            return np.exp(log_strengths) / np.exp(log_strengths).sum()
        if step_norm > 0.25 or n_keywords <= KEYWORDS_PER_BLOCK:
            history.clear()
            continue
        history.append((log_strengths, step))
        iterate_deltas, step_deltas = np.diff(history, axis=0).transpose(1, 2, 0)
        correction = iterate_deltas @ np.linalg.lstsq(step_deltas, step)[0]
        log_strengths = log_strengths - correction / max(np.abs(correction).max(), 1)
    raise ArithmeticError(
        f"the strengths did not settle within {_MAX_ITERATIONS} passes"
    )


def keyword_strengths(counts: DataFrame) -> DataFrame:
    """Return `(keyword, n_wins, strength)` for every keyword with at least one hit.

    A keyword wins against another in each document that contains both and where it has more hits. Every
    pair also has a prior of one win each way, so keywords that never co-occur can still be compared.
    """
    pairs = materialize(count_keyword_pairs(counts), "pairs")
    totals = pairs.groupBy(col("keyword_a").alias("keyword")).agg(
        F.sum("n_ahead").alias("n_won")
    )
    indexed = with_running_total(
        totals.withColumn("all", lit(0)), "all", "keyword", lit(1)
    )
    n_wins = col("n_won") + col("group_total") - 1
    keyword_index = col("running_total") - 1
    keywords = materialize(
        indexed.select("keyword", keyword_index.alias("at"), n_wins.alias("n_wins")),
        "keywords",
    )

    for side, other_side in ("ab", "ba"):
        index_lookup = keywords.select(
            col("keyword").alias(f"keyword_{side}"), col("at").alias(side)
        )
        pairs = lookup(
            pairs, index_lookup, [f"keyword_{side}"], spread=f"keyword_{other_side}"
        )
    comparisons = pairs.selectExpr(
        "stack(2, a, b, n_ahead, 0L, b, a, 0L, n_ahead) AS (at, other, won, lost)"
    )
    strengths = fit_strengths(comparisons, keywords.count())
    strengths_table = pa.table({"at": np.arange(len(strengths)), "strength": strengths})
    return keywords.join(
        counts.sparkSession.createDataFrame(strengths_table), "at"
    ).drop("at")
