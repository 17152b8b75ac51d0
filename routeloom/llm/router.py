"""Learn a partition of a vector space (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with few edges between them. A small network is then
trained to predict a vector's partition, which extends the partitioning to the whole space. When more partitions
are needed than one sample can fill, each partition is split again in the same way.
"""

from dataclasses import dataclass

import numpy as np

from routeloom.llm.arrays import lengths_to_offsets
from routeloom.llm.learning import Adam, softmax

_NUM_NEIGHBOURS = 10
_HIDDEN_UNITS = 128
_TRAINING_STEPS, _BATCH_ROWS = 400, 256
_SMOOTHING_STEPS, _REFINING_STEPS = 60, 15
_ROWS_PER_BATCH = 256


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, including itself."""
    k = min(_NUM_NEIGHBOURS + 1, len(points))
    neighbours = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        neighbours.append(
            np.argpartition(points[start : start + _ROWS_PER_BATCH] @ points.T, -k)[
                :, -k:
            ].copy()
        )
    return np.vstack(neighbours)


def partition_graph(
    graph: np.ndarray, depth: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition by recursive bisection. The halves of a split differ by at most one node.

    Repeatedly averaging random values over neighbours approximates a partition's Fiedler vector. Splitting it at
    the median gives a spectral cut, which is refined by swapping the nodes most connected to the other side.
    """
    edges = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, dest, part_ids = (
        np.concatenate(edges),
        np.concatenate(edges[::-1]),
        np.zeros(len(graph), np.int64),
    )

    def neighbour_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(source, values[dest], len(graph)) / degree

    def split_at_median(values: np.ndarray) -> np.ndarray:
        rank = np.empty(len(graph), np.int64)
        rank[np.lexsort((values, part_ids))] = np.arange(len(graph))
        return rank >= (sizes.cumsum() - sizes // 2)[part_ids]

    for _ in range(depth):
        is_internal = part_ids[source] == part_ids[dest]
        source, dest = source[is_internal], dest[is_internal]
        degree, sizes = np.maximum(
            np.bincount(source, minlength=len(graph)), 1
        ), np.bincount(part_ids)
        values = rng.normal(size=len(graph))
        for _ in range(_SMOOTHING_STEPS):
            values = values + neighbour_mean(values)
            values -= np.bincount(part_ids, values)[part_ids] / sizes[part_ids]
        side = split_at_median(values)
        for _ in range(_REFINING_STEPS):
            side = split_at_median(
                neighbour_mean(side) + side * rng.uniform(0, 0.1, len(graph))
            )
        part_ids = 2 * part_ids + side
    return part_ids


@dataclass(frozen=True)
class Router:
    """A one-hidden-layer network that predicts how likely each partition is to contain a vector's neighbours."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.layers[0])

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return len(self.layers[-1])

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the partition probabilities for each unit vector."""
        return softmax(self._forward(points)[1])

    def best_part(self, points: np.ndarray) -> np.ndarray:
        """Return the most likely partition for each unit vector."""
        return self._forward(points)[1].argmax(axis=1)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(points @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    @staticmethod
    def fit(sample: np.ndarray, num_parts: int) -> "Router":
        """Learn ``num_parts`` partitions, rounded down to a power of two, or fewer if the sample is too small."""
        rng = np.random.default_rng(0)
        points = np.unique(normalize_vectors(sample), axis=0)
        depth = (
            max(min(num_parts, len(points) // (2 * _NUM_NEIGHBOURS)), 1).bit_length()
            - 1
        )
        hidden_weights = rng.normal(scale=0.1, size=(sample.shape[1], _HIDDEN_UNITS))
        output_weights = np.zeros((_HIDDEN_UNITS, 2**depth))
        router = Router(
            (
                hidden_weights,
                np.zeros(_HIDDEN_UNITS),
                output_weights,
                np.zeros(2**depth),
            )
        )
        if not depth:
            return router
        graph = build_knn_graph(points)
        neighbour_parts = partition_graph(graph, depth, rng)[graph]
        optimiser = Adam(*router.layers)
        for step in range(_TRAINING_STEPS):
            batch = rng.integers(len(points), size=_BATCH_ROWS)
            hidden, logits = router._forward(points[batch])
            # Use the neighbours' partition distribution as a soft label, so next-best partitions are learned too.
            errors = softmax(logits)
            np.subtract.at(
                errors,
                (np.arange(_BATCH_ROWS)[:, None], neighbour_parts[batch]),
                1 / graph.shape[1],
            )
            hidden_grad = errors @ output_weights.T * (hidden > 0)
            gradients = (
                points[batch].T @ hidden_grad,
                hidden_grad.sum(axis=0),
                hidden.T @ errors,
                errors.sum(axis=0),
            )
            optimiser.step(0.01 * (1 - step / _TRAINING_STEPS), *gradients)
        return router


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: each partition of ``root`` is subdivided by the corresponding router in ``branches``."""

    root: Router
    branches: tuple[Router, ...]

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.root.dimensions

    @property
    def parts(self) -> int:
        """The total number of partitions across all branches."""
        return sum(branch.parts for branch in self.branches)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return the partition probabilities for each unit vector: P(branch) * P(partition | branch)."""
        weighted_branches = zip(self.root.probabilities(points).T, self.branches)
        return np.hstack(
            [
                weight[:, None] * branch.probabilities(points)
                for weight, branch in weighted_branches
            ]
        )

    def best_part(self, points: np.ndarray) -> np.ndarray:
        """Return the best partition of the best branch, evaluating only two networks per unit vector."""
        branch_ids = self.root.best_part(points)
        part_ids = lengths_to_offsets(
            np.array([branch.parts for branch in self.branches])
        )[branch_ids]
        for branch_id in np.unique(branch_ids):
            part_ids[branch_ids == branch_id] += self.branches[branch_id].best_part(
                points[branch_ids == branch_id]
            )
        return part_ids
