"""Shared utilities for model training."""

from collections.abc import Mapping
from math import prod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode


def sum_vectors(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum the `vector` column element-wise, collecting only the result to the driver."""
    sums = (
        vectors_df.select(posexplode("vector").alias("place", "value"))
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def count_parameters(shapes: Mapping[str, tuple[int, ...]]) -> int:
    """Return the total number of elements in arrays of the given shapes."""
    return sum(map(prod, shapes.values()))


def named_views(
    vector: np.ndarray, shapes: Mapping[str, tuple[int, ...]]
) -> dict[str, np.ndarray]:
    """Return named array views into a flat vector, which can be updated or averaged as a whole."""
    parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes.values()])[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a weight vector in place."""

    def __init__(self, weights: np.ndarray) -> None:
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormals.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._weights -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-7)
