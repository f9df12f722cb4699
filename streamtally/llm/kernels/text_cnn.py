"""NumPy convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word vector is the sum of the embeddings of the word's hash and its prefix hashes, so
inflections of a stem share parameters. Filters of several widths are convolved over the vectors,
k-max pooling keeps the top activations of each filter, and a logistic layer produces the score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator

from streamtally.llm.kernels.arrays import mix64
from streamtally.llm.kernels.texts import (
    LOWER_ALPHANUMERIC_TABLE,
    TokenizedTexts,
    concatenate_texts,
    split_words,
)

_PREFIX_LENGTHS = range(3, 9)
_WORDS_PER_BATCH = 1 << 14
_EVIDENCE_STEPS = 25
_EVIDENCE_GAIN = 3.0
_MIN_EVIDENCE = 1e-4
# Prior: roughly one in this many hashes is predictive of the label.
_HASHES_PER_CAUSE = 1000


@dataclass(frozen=True)
class TextCnnConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        embeddings: Maximum number of hashes with an embedding. All others map to the zero vector.
        dimensions: Embedding dimension.
        widths: Filter widths, in words.
        filters: Number of filters per width.
        maxima: Number of activations kept per filter by k-max pooling. Values above 1 let several
            weak signals accumulate (Kalchbrenner, Grefenstette and Blunsom, 2014).
        steps, batch_texts, learning_rate: Step count, batch size and learning rate for Adam.
    """

    embeddings: int = 1 << 14
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    maxima: int = 4
    steps: int = 300
    batch_texts: int = 16
    learning_rate: float = 0.01
    seed: int = 0


@dataclass
class TextCnn:
    """A trained text CNN model.

    Attributes:
        hashes: Sorted feature hashes that have an embedding.
        embeddings: One row per hash, plus a final zero row for out-of-vocabulary hashes.
        kernels: Weights indexed by (window offset, dimension, filter), zero-padded beyond each
            filter's width.
        output: Output layer weights for each filter's pooled activations, followed by the bias.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    output: np.ndarray

    @classmethod
    def train(cls, texts: pa.Array, labels: np.ndarray, config: TextCnnConfig) -> Self:
        """Train a model on texts with boolean labels, using class-balanced batches."""
        rng = np.random.default_rng(config.seed)
        words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
        features = _hash_features(words)
        model = cls._initial(
            *_compute_initial_evidence(words, features, labels, config), config, rng
        )
        class_indices = [np.flatnonzero(labels == label) for label in (False, True)]
        if not all(map(len, class_indices)):
            model.output[:] = 0
            model.output[-1] = np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
            )
            return model

        embedding_ids = model._rows(features)
        optimizer = _AdamOptimizer(
            [model.embeddings, model.kernels, model.output], config
        )
        for _ in range(config.steps):
            for indices in class_indices:
                for idx in rng.choice(indices, config.batch_texts // 2):
                    codes = words.codes[words.bounds[idx] : words.bounds[idx + 1]]
                    model._add_gradients(
                        embedding_ids[:, codes], labels[idx], *optimizer.gradients
                    )
            optimizer.step()
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means the positive class is more likely."""
        words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
        vectors = self._vectors(self._rows(_hash_features(words)))
        pooled = np.zeros((len(texts), len(self.output) - 1))
        for row, (start, end) in zip(pooled, pairwise(words.bounds), strict=True):
            batches = self._responses(
                self._windows(vectors.take(words.codes[start:end], axis=0))
            )
            row[:] = self._greatest(
                np.hstack([self._greatest(batch) for batch in batches])
            ).ravel()
        return self._probability(pooled)

    @property
    def _maxima(self) -> int:
        return (len(self.output) - 1) // self.kernels.shape[-1]

    def _greatest(self, activations: np.ndarray) -> np.ndarray:
        return np.sort(np.partition(activations, -self._maxima)[:, -self._maxima :])

    @classmethod
    def _initial(
        cls,
        hashes: np.ndarray,
        evidence: np.ndarray,
        config: TextCnnConfig,
        rng: Generator,
    ) -> Self:
        """Initialize small random weights, with one filter preset to sum a text's evidence."""
        embeddings = rng.normal(0, 0.02, (len(hashes) + 1, config.dimensions))
        embeddings[:-1, 0], embeddings[-1] = -np.log1p(-evidence), 0
        widths = np.repeat(config.widths, config.filters)
        kernels = rng.normal(0, 0.2, (max(widths), config.dimensions, len(widths)))
        kernels *= np.arange(max(widths))[:, None, None] < widths
        output = rng.normal(0, 0.1, len(widths) * config.maxima + 1)
        kernels[0, 0, 0], output[: config.maxima], output[-1] = (
            2,
            _EVIDENCE_GAIN,
            -_EVIDENCE_GAIN,
        )
        return cls(
            hashes,
            *(param.astype(np.float32) for param in (embeddings, kernels, output))
        )

    def _rows(self, features: np.ndarray) -> np.ndarray:
        indices = pc.index_in(features.ravel(), pa.array(self.hashes))
        return indices.fill_null(len(self.hashes)).to_numpy().reshape(features.shape)

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(ids, axis=0) for ids in embedding_ids)

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        """Return a sliding window view of the word vectors, padded with all-zero windows."""
        width, dimensions, _ = self.kernels.shape
        padded = np.zeros((len(vectors) + self._maxima + width, dimensions), np.float32)
        padded[: len(vectors)] = vectors
        shape = (len(vectors) + self._maxima, width * dimensions)
        return np.ndarray(shape, np.float32, padded, strides=padded.strides)

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        filters = self.kernels.reshape(windows.shape[1], -1).T
        num_batches = len(windows) // _WORDS_PER_BATCH + 1
        for batch_idx in range(num_batches):
            start, end = (
                i * len(windows) // num_batches for i in (batch_idx, batch_idx + 1)
            )
            yield filters @ windows[start:end].copy().T

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled * self.output[:-1]).sum(axis=-1) + self.output[-1]
        return np.exp(-np.logaddexp(0, -logits))

    def _add_gradients(
        self,
        embedding_ids: np.ndarray,
        label: bool,
        grad_embeddings: np.ndarray,
        grad_kernels: np.ndarray,
        grad_output: np.ndarray,
    ) -> None:
        """Backpropagate one text's logistic loss through the windows selected by k-max pooling."""
        windows = self._windows(self._vectors(embedding_ids))
        activations = np.hstack(list(self._responses(windows)))
        top_k = activations.argsort()[:, -self._maxima :]
        pooled = np.take_along_axis(activations, top_k, axis=1).ravel()
        error = self._probability(pooled) - label
        grad_output += error * np.append(pooled, 1)
        grad_pooled = error * self.output[:-1].reshape(*top_k.shape, 1)
        grad_kernels += (
            (windows[top_k] * grad_pooled).sum(axis=1).T.reshape(self.kernels.shape)
        )
        for offset, kernel in enumerate(self.kernels):
            in_bounds = top_k + offset < embedding_ids.shape[1]
            active_ids = embedding_ids[:, top_k[in_bounds] + offset]
            np.add.at(
                grad_embeddings,
                active_ids,
                (kernel.T[:, None] * grad_pooled)[in_bounds],
            )


class _AdamOptimizer:
    """Adam optimizer that updates weights in place from gradients accumulated between steps.

    Weights initialized to zero are treated as padding and stay frozen.
    """

    def __init__(self, weights: Sequence[np.ndarray], config: TextCnnConfig):
        self._weights = weights
        self._shape = config
        self._steps = 0
        self._is_free = [param != 0 for param in weights]
        self.gradients, self._means, self._squares = (
            [np.zeros_like(param) for param in weights] for _ in range(3)
        )

    def step(self) -> None:
        self._steps += 1
        state = self._weights, self._is_free, self.gradients, self._means, self._squares
        for weights, is_trainable, grad, exp_avg, exp_avg_sq in zip(
            *state, strict=True
        ):
            grad *= is_trainable / np.float32(self._shape.batch_texts)
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            # The large epsilon keeps correctly classified texts from shifting rare-word embeddings.
            denom = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 0.01
            weights -= (
                self._shape.learning_rate / (1 - 0.9**self._steps) * exp_avg / denom
            )
            grad[:] = 0


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return word and prefix hashes, indexed by (feature type, word).

    A prefix hash is 0 if the word is shorter than the prefix length.
    """
    data, offsets = concatenate_texts(words.vocabulary)
    padded = np.append(data, np.zeros(8, np.uint8))
    leading_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)[offsets[:-1]]
    lengths = np.diff(offsets)
    prefix_hashes = [
        mix64(leading_bytes & np.uint64((1 << 8 * prefix_len) - 1))
        * (lengths >= prefix_len)
        for prefix_len in _PREFIX_LENGTHS
    ]
    return np.stack([words.hashes(), *prefix_hashes])


def _compute_initial_evidence(
    words: TokenizedTexts,
    features: np.ndarray,
    labels: np.ndarray,
    config: TextCnnConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Select predictive and frequent hashes to embed, and return them with their evidence scores.

    Max pooling passes gradients to one window per filter, so a randomly initialized model would
    rarely find the few predictive words in long texts. A noisy-OR model fitted by expectation
    maximization identifies them up front, without crediting words that merely co-occur with them.
    """
    hashes, codes = np.unique(features, return_inverse=True)
    codes = codes.reshape(features.shape).astype(np.int32)
    # Deduplicate words within each text, so a stem counts once per distinct inflection.
    text_words = [
        np.unique(words.codes[start:end]) for start, end in pairwise(words.bounds)
    ]
    text_ids = np.arange(len(text_words)).repeat(
        [len(word_ids) for word_ids in text_words]
    )
    text_words = np.concatenate([np.empty(0, np.int32), *text_words])
    doc_freq = np.bincount(text_words, minlength=codes.shape[1])
    counts = np.bincount(codes.ravel(), np.tile(doc_freq, len(codes)))
    pos_codes = codes[:, text_words[labels[text_ids]]].ravel()
    text_ids = np.tile(text_ids[labels[text_ids]], len(codes))
    pos_counts = np.bincount(pos_codes, minlength=len(hashes))

    posterior = _indicator_posterior(pos_counts, counts)
    for prefix_codes, longer_codes in pairwise([*codes[1:], codes[0]]):
        # A prefix that covers no more positives than a longer form would only add false positives.
        longer_codes = np.where(hashes[longer_codes] > 0, longer_codes, codes[0])
        posterior[
            prefix_codes[pos_counts[prefix_codes] == pos_counts[longer_codes]]
        ] = 0
    evidence = posterior * pos_counts / (2 * counts + 1)
    is_candidate = evidence[pos_codes] >= _MIN_EVIDENCE
    text_ids = text_ids[is_candidate]
    pos_codes = pos_codes[is_candidate]
    for _ in range(_EVIDENCE_STEPS):
        pos_prob = -np.expm1(
            np.bincount(text_ids, np.log1p(-evidence[pos_codes])) - _MIN_EVIDENCE
        )
        soft_counts = np.bincount(
            pos_codes, evidence[pos_codes] / pos_prob[text_ids], len(hashes)
        )
        evidence = soft_counts * posterior / (counts * posterior + 1)

    priority = np.where(
        evidence >= _MIN_EVIDENCE, len(text_words) + 1 + evidence, counts
    ) * (hashes > 0)
    selected = np.sort(np.argsort(-priority, kind="stable")[: config.embeddings])
    selected = selected[priority[selected] > 1]
    return hashes[selected], evidence[selected]


def _indicator_posterior(pos_counts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the posterior that each hash has 30x, rather than 1x, the base odds of a positive."""
    base_rate = (pos_counts.sum() + 1) / (counts.sum() + 2)
    log_likelihood_ratio = pos_counts * np.log(30) - counts * np.log1p(29 * base_rate)
    return np.exp(-np.logaddexp(0, np.log(_HASHES_PER_CAUSE) - log_likelihood_ratio))
