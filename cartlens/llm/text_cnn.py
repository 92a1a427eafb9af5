"""A small convolutional text classifier in NumPy.

Each word vector is the sum of the hashed embeddings of the word and its stems. The vectors pass
through convolution filters of several widths, k-max pooling over the full text, and a logistic
output layer. See Kim, "Convolutional Neural Networks for Sentence Classification",
and Kalchbrenner et al., "A Convolutional Neural Network for Modelling Sentences" (both 2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartlens.llm.tokens import letters_lowered, split_words

# Bucket 0 pads the end of a text, and its embedding stays zero.
_PADDING = 0
# Long texts are convolved in chunks of this many windows.
_RUN_WINDOWS = 1 << 12
# Upper bound on a bucket's initial value, and the pseudo-count of neutral texts used to smooth it.
_START_SCALE, _PRIOR_TEXTS = 6, 5
# Initial probability and number of EM iterations for the noisy-OR fit. Stopping early prevents
# one of several correlated buckets from absorbing all the weight.
_FIRST_CHANCE, _CREDIT_ROUNDS = 0.01, 3


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters.

    `filters` is the number of filters per width. K-max pooling keeps each filter's top `maxima`
    activations, which distinguishes a single use of an ambiguous word from repeated use.

    Training runs for `epochs` epochs, or longer if needed to reach `least_steps` batches.
    Each word or stem is masked with probability `dropout`, so the model cannot memorise a text
    from a single rare word.
    """

    buckets: int = 1 << 19
    dimensions: int = 8
    stems: Sequence[int] = (3, 4, 5, 7)
    widths: Sequence[int] = (1, 2, 3)
    filters: int = 8
    maxima: int = 4
    epochs: int = 3
    least_steps: int = 150
    batch_size: int = 32
    learning_rate: float = 0.1
    dropout: float = 0.1
    seed: int = 0

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as a matrix of hash bucket IDs.

        There is one column per word, followed by padding. The first row holds the full words,
        followed by one row per stem length.
        """
        words, counts = split_words(texts, letters_lowered())
        hashes = words.hashes(self.stems) >> 32
        buckets = (hashes * (self.buckets - 1) >> 32).astype(np.int32) + 1
        padding = np.full(
            (len(buckets), max(self.widths) + self.maxima - 1), _PADDING, np.int32
        )
        ends = np.cumsum(counts)
        return [
            np.hstack([buckets[:, end - n : end], padding])
            for n, end in zip(counts, ends)
        ]


class TextCnn:
    """A CNN text classifier. The number of parameters depends only on the settings."""

    def __init__(self, settings: CnnConfig):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters)
        # All filters share one array, so narrower filters are zero-padded to the maximum width.
        self._taps = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        shape = (widths.max(), len(widths), settings.dimensions)
        self.kernels = rng.normal(0, 0.2, shape).astype(np.float32) * self._taps
        self.biases = np.zeros((settings.maxima, len(widths)), np.float32)
        self.weights = np.full(self.biases.shape, 1 / self.biases.size, np.float32)
        self.intercept = np.zeros(1, np.float32)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        pooled = np.array(
            [self._pool(encoded)[0] for encoded in self.settings.encode(texts)]
        )
        return self._output(pooled)[1]

    def fit(self, encoded: Sequence[np.ndarray], labels: np.ndarray) -> "TextCnn":
        """Train on encoded texts with 0/1 labels, minimising cross-entropy with AdaGrad.

        If either class is missing, training is skipped and the model predicts the smoothed
        positive rate for every text.
        """
        settings = self.settings
        positive_rate = (labels.sum() + 1) / (len(labels) + 3)
        self.intercept[0] = np.log(positive_rate / (1 - positive_rate))
        if len(set(labels)) < 2:
            return self
        self._start_from_counts(encoded, labels)
        rng = np.random.default_rng(settings.seed)
        lr = settings.learning_rate
        dense_params = [self.kernels, self.biases, self.weights, self.intercept]
        dense_sq_sums = [np.ones_like(param) for param in dense_params]
        emb_sq_sums = np.ones(settings.buckets, np.float32)

        def apply_dropout(text: np.ndarray) -> np.ndarray:
            return text * (rng.random(text.shape, np.float32) >= settings.dropout)

        n_samples = max(
            settings.epochs * len(labels), settings.least_steps * settings.batch_size
        )
        order = np.hstack(
            [rng.permutation(len(labels)) for _ in range(0, n_samples, len(labels))]
        )
        for start in range(0, n_samples, settings.batch_size):
            batch_idx = order[start : start + settings.batch_size]
            inputs = [apply_dropout(encoded[i]) for i in batch_idx]
            *dense_grads, (buckets, emb_grads) = self.gradients(
                inputs, labels[batch_idx]
            )
            for param, grad, sq_sum in zip(dense_params, dense_grads, dense_sq_sums):
                sq_sum += grad**2
                param -= lr * grad / np.sqrt(sq_sum)
            emb_sq_sums[buckets] += (emb_grads**2).sum(axis=1)
            self.embeddings[buckets] -= (
                lr * emb_grads / np.sqrt(emb_sq_sums[buckets, None])
            )
        return self

    def gradients(self, encoded: Sequence[np.ndarray], labels: np.ndarray) -> tuple:
        """Compute gradients of the summed cross-entropy. Only the pooled windows contribute.

        Returns the gradients of the kernels, biases, weights and intercept, followed by a
        (bucket IDs, embedding gradients) pair.
        """
        pooled, positions = zip(*map(self._pool, encoded))
        hidden, scores = self._output(np.array(pooled))
        errors = (scores - labels).astype(np.float32)
        pooled_grads = errors[:, None, None] * self.weights * (hidden > 0)

        # Axes: text, word or stem, kernel tap, top-k rank, filter, and embedding dim for `vectors`.
        taps = np.arange(len(self.kernels))[:, None, None]
        window_buckets = np.array(
            [text[:, pos + taps] for text, pos in zip(encoded, positions)]
        )
        vectors = self.embeddings[window_buckets].sum(axis=1)
        kernel_grads = np.einsum("nmf,ntmfd->tfd", pooled_grads, vectors) * self._taps
        buckets, inverse_idx = np.unique(window_buckets, return_inverse=True)
        emb_grads = np.zeros((len(buckets), vectors.shape[-1]), np.float32)
        for dim_grads, vector_grads in zip(
            emb_grads.T, np.einsum("nmf,tfd->dntmf", pooled_grads, self.kernels)
        ):
            occurrence_grads = np.broadcast_to(
                vector_grads[:, None], window_buckets.shape
            )
            dim_grads[:] = np.bincount(inverse_idx.ravel(), occurrence_grads.ravel())
        emb_grads[buckets == _PADDING] = 0
        weight_grads = np.tensordot(errors, hidden, 1)
        return (
            kernel_grads,
            pooled_grads.sum(axis=0),
            weight_grads,
            errors.sum(),
            (buckets, emb_grads),
        )

    def _pool(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations and the start positions of their windows."""
        overlap = len(self.kernels) - 1
        top_k = self.settings.maxima
        chunk_results = []
        for start in range(0, encoded.shape[1] - overlap, _RUN_WINDOWS):
            chunk = encoded[:, start : start + _RUN_WINDOWS + overlap]
            vectors = self.embeddings.take(chunk, axis=0).sum(axis=0)
            count = len(vectors) - overlap
            conv_out = sum(
                k @ vectors[tap : tap + count].T for tap, k in enumerate(self.kernels)
            )
            values, positions = _pop_top_k(conv_out, top_k)
            chunk_results.append((values, positions + start))
        if len(chunk_results) == 1:
            return chunk_results[0]
        values, positions = map(np.vstack, zip(*chunk_results))
        top_values, top_idx = _pop_top_k(values.T, top_k)
        return top_values, np.take_along_axis(positions, top_idx, axis=0)

    def _output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        logits = (hidden * self.weights).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.intercept
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)

    def _start_from_counts(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Warm-start the first embedding dimension with each bucket's association with label 1.

        Max pooling passes gradients to only a few windows per filter. With random initial
        weights, those rarely contain the predictive words of a long text.
        """
        probs = fit_noisy_or(encoded, labels, self.settings.buckets)
        self.embeddings[:, 0] = _START_SCALE * probs
        self.kernels[0, :, 0] += 1
        hidden, _ = self._output(np.array([self._pool(text)[0] for text in encoded]))
        self.intercept -= np.tensordot(hidden, self.weights).mean()


def fit_noisy_or(
    encoded: Sequence[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Estimate, for each of `size` buckets, the probability that it alone causes label 1.

    Fits a noisy-OR model by expectation-maximisation. When a predictive word explains a text's
    label, the other words in that text get little weight, however rare they are.
    """
    text_buckets = [np.setdiff1d(text, _PADDING) for text in encoded]
    doc_freq = np.bincount(np.concatenate(text_buckets), minlength=size) + _PRIOR_TEXTS
    positives = [buckets for buckets, label in zip(text_buckets, labels) if label]
    buckets = np.concatenate(positives)
    text_idx = np.repeat(range(len(positives)), [*map(len, positives)])
    probs = _FIRST_CHANCE * np.bincount(buckets, None, size) / doc_freq
    leak_prob = _FIRST_CHANCE
    for _ in range(_CREDIT_ROUNDS):
        p_all_inactive = np.exp(
            np.bincount(text_idx, np.log1p(-probs)[buckets], len(positives))
        )
        inv_likelihood = 1 / (1 - (1 - leak_prob) * p_all_inactive)
        probs *= np.bincount(buckets, inv_likelihood[text_idx], size) / doc_freq
        leak_prob *= inv_likelihood.sum() / len(labels)
    return probs


def _pop_top_k(rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `count` largest values and their indices, with one column per input row.

    Modifies `rows` in place, setting the selected entries to -inf.
    """
    values = np.empty((count, len(rows)), rows.dtype)
    indices = np.empty((count, len(rows)), int)
    row_idx = np.arange(len(rows))
    for value, col_idx in zip(values, indices):
        col_idx[:] = rows.argmax(axis=1)
        value[:], rows[row_idx, col_idx] = rows[row_idx, col_idx], -np.inf
    return values, indices
