"""A fastText-style bag-of-subwords text classifier (after Joulin, Grave, Bojanowski and Mikolov, 2016).

A text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax.
An out-of-vocabulary word, such as a misspelt insult, still shares most n-grams with the original word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from routeloom.llm.arrays import lengths_to_offsets
from routeloom.llm.documents import decoded
from routeloom.llm.learning import Adam, softmax

_SHORTEST, _LONGEST = 3, 6
_HASH_BITS = 23
NUM_HASH_BUCKETS = 2**_HASH_BITS
_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)
# Feature scale for training: each n-gram of a word with 1% frequency has a relative frequency of about 1/1000.
_UNIT = 1000.0


def _hash_subwords(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position, a mask of subword starts, and the text offsets.

    Words are lowercased alphanumeric runs. A subword may include the word boundary at either end.
    """
    lowered = [f" {text.lower()}" for text in decoded(texts)]
    offsets = lengths_to_offsets(np.fromiter(map(len, lowered), np.int64))
    characters = np.frombuffer(
        ("".join(lowered) + " " * _LONGEST).encode("utf-32-le"), "<U1"
    )
    in_word = np.strings.isalnum(characters)
    code_points = characters.view("<u4") * in_word
    hashes = code_points[: offsets[-1]] * _STEP + code_points[1 : offsets[-1] + 1]
    is_subword = True
    for length in range(_SHORTEST, _LONGEST + 1):
        hashes = (hashes + 1) * _STEP + code_points[length - 1 :][: offsets[-1]]
        is_subword = is_subword & in_word[length - 2 :][: offsets[-1]]
        yield hashes * _MIX >> (32 - _HASH_BITS), is_subword, offsets


class SubwordBags(NamedTuple):
    """A sparse matrix of the relative frequency (``share``) of each ``subword`` in each ``text``, sorted by text."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    @property
    def amounts(self) -> np.ndarray:
        """The relative frequencies, scaled for training."""
        return self.share * _UNIT


def build_subword_bags(
    texts: pa.Array, hash_mask: np.ndarray | None = None
) -> SubwordBags:
    """Build subword bags from UTF-8 texts. ``hash_mask`` filters subwords without changing relative frequencies."""
    entries, totals = [], 0
    for hashes, is_subword, offsets in _hash_subwords(texts):
        totals = totals + np.add.reduceat(is_subword, offsets[:-1], dtype=np.int64)
        starts = np.flatnonzero(
            is_subword if hash_mask is None else is_subword & hash_mask.take(hashes)
        )
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        entries.append(text_ids << _HASH_BITS | hashes[starts])
    distinct, counts = np.unique(np.concatenate(entries), return_counts=True)
    text_ids, subword_hashes = np.divmod(distinct, NUM_HASH_BUCKETS)
    return SubwordBags(text_ids, subword_hashes, counts / totals[text_ids])


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A binary softmax classifier with an embedding per hash in the sorted ``vocabulary``, and zeros for others."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @staticmethod
    def from_prior(
        num_negative: int, num_positive: int, dimensions: int
    ) -> "SubwordClassifier":
        """Create a model with an empty vocabulary that predicts only the class prior."""
        bias = np.log([num_negative + 1.0, num_positive + 1.0])
        return SubwordClassifier(
            np.zeros(0, np.int64),
            np.zeros((0, dimensions)),
            np.zeros((dimensions, 2)),
            bias,
        )

    def extended(self, subwords: np.ndarray) -> "SubwordClassifier":
        """Return a model with ``subwords`` added to the vocabulary. New embeddings start at zero."""
        vocabulary = np.union1d(self.vocabulary, subwords)
        vectors = np.zeros((len(vocabulary), len(self.weights)))
        vectors[np.searchsorted(vocabulary, self.vocabulary)] = self.vectors
        return SubwordClassifier(vocabulary, vectors, self.weights, self.bias)

    @cached_property
    def _is_known(self) -> np.ndarray:
        in_vocabulary = np.zeros(NUM_HASH_BUCKETS, bool)
        in_vocabulary[self.vocabulary] = True
        return in_vocabulary

    def bags(self, texts: pa.Array) -> SubwordBags:
        """Return bags of the texts' known subwords, encoded as vocabulary indices."""
        bags = build_subword_bags(texts, self._is_known)
        return bags._replace(subword=np.searchsorted(self.vocabulary, bags.subword))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each UTF-8 text."""
        bags = self.bags(texts)
        text_vectors = np.zeros((len(texts), len(self.weights)))
        np.add.at(
            text_vectors, bags.text, self.vectors[bags.subword] * bags.share[:, None]
        )
        return softmax(text_vectors @ self.weights + self.bias)[:, 1]

    def fitted(
        self, bags: SubwordBags, labels: np.ndarray, penalty: float, steps: int
    ) -> "SubwordClassifier":
        """Train the embeddings and softmax jointly, then prune subwords with near-zero embeddings.

        The weights are kept at unit norm so that scaling them up cannot offset the ``penalty`` on embedding norms.
        """
        targets = np.eye(2)[labels]
        rng = np.random.default_rng(0)
        vectors = np.zeros_like(self.vectors)
        bias = np.log(targets.sum(axis=0) + 1)
        weights = rng.normal(size=self.weights.shape) / np.sqrt(self.weights.size)
        optimiser = Adam(vectors, weights, bias)
        scaled_freqs = bags.amounts

        def sparse_matmul(
            values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
        ) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(target, column[source] * scaled_freqs, size)
                    for column in values.T
                ]
            )

        for step in range(steps):
            # Projecting the vectors before averaging them gives the same logits with less work.
            errors = (
                softmax(
                    sparse_matmul(
                        vectors @ weights, bags.subword, bags.text, len(labels)
                    )
                    + bias
                )
                - targets
            )
            proj_grad = sparse_matmul(errors, bags.text, bags.subword, len(vectors))
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            gradients = (
                proj_grad @ weights.T + penalty * vectors / (norms + 1e-3),
                vectors.T @ proj_grad,
                errors.sum(axis=0),
            )
            optimiser.step(0.1 * (1 - step / steps), *gradients)
            weights /= np.linalg.norm(weights)
        keep_mask = np.linalg.norm(vectors, axis=1) > 5e-3
        return SubwordClassifier(
            self.vocabulary[keep_mask], vectors[keep_mask] * _UNIT, weights, bias
        )
