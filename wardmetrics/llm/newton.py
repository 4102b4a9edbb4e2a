"""Fit a linear model with full-batch Newton steps, in few passes that each collect only sums."""

import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

# Maps margins to the loss (order 0) or to its first or second derivative (order 1 or 2).
Loss = Callable[[np.ndarray, int], np.ndarray]

_DAMPINGS = np.append(0, np.logspace(-6, 2, 17))
# A larger step could overshoot into a region where a bounded loss saturates for every row.
_MAX_STEP = 2.0
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Examples:
    """Feature rows stored as NumPy blocks, either in a local list or distributed in an RDD."""

    blocks: RDD | list[np.ndarray]

    def mean(self, sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute the mean over all rows from the per-block sums returned by ``sum_fn``.

        Each block is passed to ``sum_fn`` with an intercept column of ones appended.
        """

        def sum_and_count(block: np.ndarray) -> np.ndarray:
            return np.append(
                sum_fn(np.column_stack([block, np.ones(len(block))])), len(block)
            )

        is_distributed = isinstance(self.blocks, RDD)
        sums = (
            self.blocks.map(sum_and_count).sum()
            if is_distributed
            else sum(map(sum_and_count, self.blocks))
        )
        return sums[:-1] / sums[-1]


@contextmanager
def spread_examples(rows: DataFrame) -> Iterator[Examples]:
    """Yield the ``features`` column as distributed examples, persisted until the context exits."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch["features"].flatten().to_numpy().astype(np.float32)
            yield pa.record_batch({"count": [len(batch)], "values": [values.tobytes()]})

    packed = rows.select("features").mapInArrow(
        pack_batches, "count long, values binary"
    )
    blocks = packed.coalesce(rows.sparkSession.sparkContext.defaultParallelism).rdd.map(
        lambda row: np.frombuffer(row["values"], np.float32).reshape(row["count"], -1)
    )
    try:
        yield Examples(blocks.persist(StorageLevel.MEMORY_AND_DISK))
    finally:
        blocks.unpersist()


def _unpack_expansion(
    expansion: np.ndarray, dim: int
) -> tuple[float, np.ndarray, np.ndarray]:
    return expansion[0], expansion[1 : dim + 1], expansion[dim + 1 :].reshape(dim, dim)


def _iter_newton_steps(
    terms: tuple[np.ndarray, np.ndarray],
    weights: np.ndarray,
    l2_penalty: float,
    prev_multiplier: float,
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield candidate Newton steps for each damping value, with the clamped term's multiplier.

    The second risk term is clamped at zero. Its multiplier is 1 if the step leaves the term
    positive and 0 if negative. An intermediate value makes the step end where the term is zero.
    """
    (_, grad, hessian), (clamped_value, clamped_grad, clamped_hessian) = (
        _unpack_expansion(term, len(weights)) for term in terms
    )
    grad = grad + l2_penalty * weights
    eigenvalues, eigenvectors = np.linalg.eigh(
        hessian + prev_multiplier * clamped_hessian
    )
    for damping in _DAMPINGS:
        inv_hessian = (
            eigenvectors
            / (np.abs(eigenvalues + l2_penalty) + damping + 1e-12)
            @ eigenvectors.T
        )
        step = np.zeros_like(weights)
        # The clamp boundary is nonlinear, so correct for its curvature along the previous candidate.
        for _ in range(3):
            excess = (
                clamped_value
                + step @ clamped_hessian @ step / 2
                - clamped_grad @ inv_hessian @ grad
            )
            multiplier = np.clip(
                excess / (clamped_grad @ inv_hessian @ clamped_grad + 1e-30), 0, 1
            )
            step = -inv_hessian @ (grad + multiplier * clamped_grad)
            step = step / max(1, np.linalg.norm(step) / _MAX_STEP)
            yield step, multiplier


def minimize_risk(
    risk_fn: Callable,
    basis: np.ndarray,
    initial_weights: np.ndarray,
    max_steps: int,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise an L2-regularised risk with damped Newton steps, stopping when none improves it.

    ``risk_fn(mean_fn)`` returns two terms, each linear in values of ``mean_fn(examples, loss)``.
    The risk is their sum, with the second clamped to be non-negative. A row's margin is
    ``row @ basis @ weights``. Each iteration makes two passes over the data: one to compute the
    derivatives and one to evaluate the risk at all candidate points.
    """

    def evaluate_risks(candidates: np.ndarray) -> np.ndarray:
        def compute_mean_losses(examples: Examples, loss: Loss) -> np.ndarray:
            return examples.mean(
                lambda rows: loss(rows @ (basis @ candidates.T), 0).sum(axis=0)
            )

        base_term, clamped_term = risk_fn(compute_mean_losses)
        return (
            base_term
            + np.maximum(clamped_term, 0)
            + l2_penalty / 2 * (candidates**2).sum(axis=1)
        )

    def compute_taylor_expansion(examples: Examples, loss: Loss) -> np.ndarray:
        def sum_block(rows: np.ndarray) -> np.ndarray:
            rows = rows @ basis
            losses, first_deriv, second_deriv = (
                loss(rows @ weights, order) for order in range(3)
            )
            return np.concatenate(
                [
                    [losses.sum()],
                    first_deriv @ rows,
                    (rows.T * second_deriv @ rows).ravel(),
                ]
            )

        return examples.mean(sum_block)

    weights, multiplier = initial_weights, 1.0
    for _ in range(max_steps):
        steps, multipliers = zip(
            *_iter_newton_steps(
                risk_fn(compute_taylor_expansion), weights, l2_penalty, multiplier
            )
        )
        current_risk, *candidate_risks = evaluate_risks(
            weights + np.array([np.zeros_like(weights), *steps])
        )
        best_idx = np.argmin(candidate_risks)
        if current_risk - candidate_risks[best_idx] < _MIN_GAIN:
            return weights
        weights, multiplier = weights + steps[best_idx], multipliers[best_idx]
    warnings.warn(f"The risk was still falling after {max_steps} steps", stacklevel=2)
    return weights
