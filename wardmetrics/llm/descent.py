"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> np.ndarray:
    """Minimize an L2-regularized loss using full-batch Adam with linear learning rate decay."""
    weights = initial_weights
    moment1 = np.zeros_like(initial_weights)
    moment2 = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(weights) + l2_penalty * weights
        moment1 += (1 - _MEAN_DECAY) * (grad - moment1)
        moment2 += (1 - _SQUARE_DECAY) * (grad**2 - moment2)
        grad_rms = np.sqrt(moment2 / (1 - _SQUARE_DECAY**step)) + 1e-8
        step_size = learning_rate * (1 - (step - 1) / n_steps)
        weights = weights - step_size * moment1 / (1 - _MEAN_DECAY**step) / grad_rms
    return weights
