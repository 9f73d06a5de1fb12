"""NumPy routines for training and scoring the log-bilinear language model."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from meterhouse.llm.arrays import lengths_to_offsets

# Each mini-batch is split into groups that share noise samples, so the noise can be scored with a matrix product.
_BATCH, _GROUPS, _NOISE = 2048, 64, 8
_LEARNING_RATE = 0.3
# Noise words per example, sampled from the target word's band.
_WORD_NOISE = 2
_CELLS_PER_PRODUCT = 1 << 17
_LEAST_ROWS_PER_PRODUCT = 32
_MAX_SCORE = 40


class ModelShape(NamedTuple):
    """The input and output vocabulary sizes, context length in tokens, and embedding dimension."""

    inputs: int
    outputs: int
    context: int
    dimensions: int

    @property
    def sizes(self) -> list[int]:
        """Parameter counts for the input embeddings, context matrices, output embeddings and biases."""
        row_counts = self.inputs, self.context * self.dimensions, self.outputs
        return [*(count * self.dimensions for count in row_counts), self.outputs]


class _SparseRows(NamedTuple):
    """A row-sparse matrix, with `values` at the unique row indices in `places` and zeros elsewhere."""

    places: np.ndarray
    values: np.ndarray


class _Softmax:
    """An exact softmax in which each target's probability is proportional to `prior * exp(score)`."""

    def __init__(self, embeddings: np.ndarray, priors: np.ndarray):
        self._columns = np.ascontiguousarray(embeddings.T)
        self._priors = priors
        self._longest = np.einsum("ij,ij->i", embeddings, embeddings).max()
        self._step = max(_LEAST_ROWS_PER_PRODUCT, _CELLS_PER_PRODUCT // len(embeddings))

    def log_gains(self, predicted: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
        """Return the log ratio of each given target's probability to its prior."""
        n_examples = len(target_ids)
        batch_size = self._step
        numerators, normalisers = np.empty((2, n_examples), predicted.dtype)
        buffer = np.empty(
            (min(batch_size, n_examples), len(self._priors)), predicted.dtype
        )
        batch_starts = range(0, n_examples, batch_size)
        row_starts = np.arange(0, buffer.size, len(self._priors))
        squared_bounds = (
            np.maximum.reduceat(
                np.einsum("ij,ij->i", predicted, predicted), batch_starts
            )
            * self._longest
        )
        for start, squared_bound in zip(
            batch_starts, squared_bounds.tolist(), strict=True
        ):
            rows = slice(start, start + batch_size)
            scores = np.matmul(
                predicted[rows], self._columns, out=buffer[: n_examples - start]
            )
            # A score is bounded by the product of its vectors' norms (Cauchy-Schwarz), so clipping is rarely needed.
            if squared_bound > _MAX_SCORE**2:
                np.clip(scores, -_MAX_SCORE, _MAX_SCORE, out=scores)
            np.matmul(np.exp(scores, out=scores), self._priors, out=normalisers[rows])
            numerators[rows] = scores.take(row_starts[: len(scores)] + target_ids[rows])
        return np.log(numerators / normalisers, dtype=np.float64)


class LogBilinear:
    """A model that weights each output by `noise * exp(score)`, so zero scores give the noise distribution.

    All parameters are stored in the flat `weights` vector, which is updated in place.
    """

    def __init__(self, shape: ModelShape, noise: np.ndarray, weights: np.ndarray):
        self.shape = shape
        self.noise = noise
        self.weights = weights
        *matrices, biases = np.split(weights, np.cumsum(shape.sizes)[:-1])
        self._parts = [
            *(matrix.reshape(-1, shape.dimensions) for matrix in matrices),
            biases[:, None],
        ]
        self._squares = [np.full(len(param), 1.0, np.float32) for param in self._parts]

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Predict the next-token embedding for each context."""
        input_emb, context_weights, _, _ = self._parts
        return (
            input_emb.take(contexts, axis=0).reshape(-1, len(context_weights))
            @ context_weights
        )

    def log_chances(self, contexts: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each output given its context, normalised over all outputs."""
        _, _, output_emb, biases = self._parts
        priors = (self.noise * np.exp(biases[:, 0])).astype(np.float32)
        log_ratios = _Softmax(output_emb, priors).log_gains(
            self.predict(contexts), outputs
        )
        return np.log(priors.take(outputs), dtype=np.float64) + log_ratios

    def step(
        self,
        contexts: np.ndarray,
        outputs: np.ndarray,
        noise_ids: np.ndarray,
        extra_grad: np.ndarray,
    ) -> None:
        """Apply one sparse AdaGrad update along the `gradients`, touching only the embeddings in the batch.

        `extra_grad` is the gradient of another loss with respect to the predicted embeddings.
        """
        gradients = self._row_gradients(contexts, outputs, noise_ids, extra_grad)
        for param, accumulator, gradient in zip(
            self._parts, self._squares, gradients, strict=True
        ):
            _adagrad_step(param, accumulator, *gradient)

    def gradients(
        self, contexts: np.ndarray, outputs: np.ndarray, noise_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the noise-contrastive estimation (NCE) loss, in the same order as the weights.

        The examples are split into equal-sized consecutive groups, each using one row of `noise_ids`.
        """
        gradients = [np.zeros_like(param) for param in self._parts]
        for gradient, sparse_grad in zip(
            gradients, self._row_gradients(contexts, outputs, noise_ids, 0), strict=True
        ):
            gradient[sparse_grad.places] = sparse_grad.values
        return gradients

    def _row_gradients(
        self,
        contexts: np.ndarray,
        outputs: np.ndarray,
        noise_ids: np.ndarray,
        extra_grad: np.ndarray | int,
    ) -> list[_SparseRows]:
        input_emb, context_weights, output_emb, biases = self._parts
        batch_size, (n_groups, n_noise), dim = (
            len(outputs),
            noise_ids.shape,
            self.shape.dimensions,
        )
        context_emb = input_emb.take(contexts, axis=0).reshape(batch_size, -1)
        grouped = np.zeros(
            (n_groups, -(-batch_size // n_groups), dim), context_emb.dtype
        )
        predicted = np.matmul(
            context_emb, context_weights, out=grouped.reshape(-1, dim)[:batch_size]
        )
        pos_emb = output_emb.take(outputs, axis=0)
        neg_emb = output_emb.take(noise_ids, axis=0)
        offsets = biases[:, 0] - math.log(n_noise)
        pos_errors = (
            _sigmoid(np.einsum("ij,ij->i", predicted, pos_emb) + offsets.take(outputs))
            - 1
        )
        neg_errors = _sigmoid(
            grouped @ neg_emb.mT
            + offsets.take(noise_ids)[:, None].repeat(grouped.shape[1], axis=1)
        )
        neg_errors.reshape(-1, n_noise)[batch_size:] = 0
        tiled_errors = _repeat_as_rows(pos_errors, dim)
        predicted_grad = tiled_errors * pos_emb
        predicted_grad += (neg_errors @ neg_emb).reshape(-1, dim)[:batch_size]
        predicted_grad += extra_grad
        ids = np.append(outputs, noise_ids)
        row_grads = np.empty((batch_size + noise_ids.size, dim), context_emb.dtype)
        np.multiply(tiled_errors, predicted, out=row_grads[:batch_size])
        np.matmul(
            neg_errors.mT, grouped, out=row_grads[batch_size:].reshape(neg_emb.shape)
        )
        output_grad = _sum_by_index(ids, row_grads)
        bias_grad = np.bincount(
            ids, np.append(pos_errors, np.einsum("gij->gj", neg_errors))
        )
        return [
            _sum_by_index(
                contexts.ravel(), (predicted_grad @ context_weights.T).reshape(-1, dim)
            ),
            _SparseRows(
                np.arange(len(context_weights)), context_emb.T @ predicted_grad
            ),
            output_grad,
            _SparseRows(
                output_grad.places,
                bias_grad.take(output_grad.places).astype(context_emb.dtype)[:, None],
            ),
        ]


class Bands:
    """Maps each word to its output class (band). The words in a band must have contiguous ids."""

    def __init__(self, outputs: np.ndarray, word_probs: np.ndarray, count: int):
        self.outputs = outputs
        self.bounds = np.searchsorted(outputs, np.arange(count + 1))
        self.sizes = np.diff(self.bounds)
        self.chances = np.bincount(outputs, word_probs, count)
        self.shares = (word_probs / self.chances[outputs]).astype(np.float32)


class TwoLevelSoftmax:
    """A hierarchical softmax over bands, then words in a band. Both levels score against one predicted embedding.

    `weights` is a single matrix to allow parameter averaging. Its last rows are the per-word output embeddings.
    """

    def __init__(self, shape: ModelShape, bands: Bands, weights: np.ndarray):
        self.bands, self.weights = bands, weights
        self._first = LogBilinear(
            shape, bands.chances, weights.reshape(-1)[: sum(shape.sizes)]
        )
        self._words = weights[-len(bands.outputs) :]
        self._squares = np.full(len(self._words), 1.0, np.float32)
        self._second: dict[int, _Softmax] = {}

    def log_gains(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the natural log ratio of each word's exact conditional probability to its unigram probability."""
        bands = self.bands
        outputs = self.bands.outputs.take(words)
        log_ratios = self._first.log_chances(contexts, outputs) - np.log(
            bands.chances.take(outputs)
        )
        order = np.argsort(
            outputs.astype(np.min_scalar_type(len(bands.sizes))), kind="stable"
        )
        for output, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(outputs)).tolist())
        ):
            if start < end and bands.sizes[output] > 1:
                rows = order[start:end]
                predicted = self._first.predict(contexts.take(rows, axis=0))
                log_ratios[rows] += self._band(output).log_gains(
                    predicted, words.take(rows) - bands.bounds[output]
                )
        return log_ratios

    def learn(
        self, contexts: np.ndarray, words: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of NCE training on both levels. Each mini-batch is strided across all examples."""
        bands = self.bands
        n_batches = -(-len(words) // _BATCH)
        for i, noise_ids in enumerate(
            rng.choice(
                len(bands.chances), (n_batches, _GROUPS, _NOISE), p=bands.chances
            )
        ):
            rows = np.arange(i, len(words), n_batches)
            inputs = contexts.take(rows, axis=0)
            targets = words.take(rows)
            outputs = bands.outputs.take(targets).astype(np.intp)
            self._first.step(
                inputs,
                outputs,
                noise_ids,
                self._learn_words(inputs, targets, outputs, rng),
            )
        self._second.clear()

    def _band(self, output: int) -> _Softmax:
        """Return the softmax over a band's words, cached until the next training pass."""
        if output not in self._second:
            band = slice(*self.bands.bounds[output : output + 2])
            self._second[output] = _Softmax(self._words[band], self.bands.shares[band])
        return self._second[output]

    def _learn_words(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        outputs: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Update the word embeddings using noise sampled uniformly from each word's band.

        Return the gradient with respect to the predicted embeddings.
        """
        bands, dim = self.bands, self.weights.shape[1]
        rows = np.flatnonzero(bands.sizes.take(outputs) > 1)
        outputs = outputs.take(rows)
        predicted = self._first.predict(contexts.take(rows, axis=0))
        band_sizes = bands.sizes.take(outputs)
        candidates = np.empty((1 + _WORD_NOISE, len(rows)), np.intp)
        candidates[0], candidates[1:] = (
            words.take(rows),
            rng.random((len(rows), _WORD_NOISE)).T.copy() * band_sizes,
        )
        candidates[1:] += bands.bounds.take(outputs)
        candidate_emb = self._words.take(candidates, axis=0)
        offsets = np.log(
            bands.shares.take(candidates) * band_sizes / _WORD_NOISE, dtype=np.float32
        )
        errors = _sigmoid(np.einsum("ij,kij->ki", predicted, candidate_emb) + offsets)
        errors[0] -= 1
        tiled_errors = _repeat_as_rows(errors, dim)
        predicted_grad = np.zeros((len(words), dim), predicted.dtype)
        _set_rows(
            predicted_grad,
            rows,
            np.multiply(tiled_errors, candidate_emb, out=candidate_emb).sum(axis=0),
        )
        row_grads = np.multiply(tiled_errors, predicted, out=tiled_errors).reshape(
            -1, dim
        )
        _adagrad_step(
            self._words, self._squares, *_sum_by_index(candidates.ravel(), row_grads)
        )
        return predicted_grad


def init_weights(shape: ModelShape, bands: Bands, seed: int) -> np.ndarray:
    """Initialise `TwoLevelSoftmax` weights: zeros for the per-word output embeddings, small random values elsewhere."""
    n_rows = -(-sum(shape.sizes) // shape.dimensions)
    weights = np.zeros((n_rows + len(bands.outputs), shape.dimensions), np.float32)
    np.random.default_rng(seed).standard_normal(dtype=np.float32, out=weights[:n_rows])
    weights[:n_rows] *= 0.05
    return weights


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradient: np.ndarray,
) -> None:
    """Apply one AdaGrad update in place to the rows at `indices`, which must be unique."""
    accumulator[indices] = sum_squares = accumulator.take(indices) + np.einsum(
        "ij,ij->i", gradient, gradient
    )
    updates = _repeat_as_rows(_LEARNING_RATE / np.sqrt(sum_squares), weights.shape[1])
    updates *= gradient
    _set_rows(
        weights,
        indices,
        np.subtract(weights.take(indices, axis=0), updates, out=updates),
    )


def _set_rows(matrix: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Overwrite the rows indexed by `places`. Copying each row as one item is much faster than element-wise."""
    row_dtype = f"V{matrix.itemsize * matrix.shape[1]}"
    matrix.view(row_dtype).put(places, rows.view(row_dtype))


def _repeat_as_rows(factors: np.ndarray, width: int) -> np.ndarray:
    """Repeat each factor across a row. Multiplying by the result is faster than broadcasting along short rows."""
    return factors.repeat(width).reshape(*factors.shape, width)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _sum_by_index(places: np.ndarray, rows: np.ndarray) -> _SparseRows:
    """Sum the rows that share an index in `places`. Most indices occur once, so their rows are just copied."""
    # Packing the index and row number into one integer and sorting is several times faster than `argsort`.
    bits = len(places).bit_length()
    sort_keys = np.left_shift(places, bits, dtype=np.int64) | np.arange(len(places))
    sort_keys.sort()
    sorted_indices = sort_keys >> bits
    order = sort_keys & ((1 << bits) - 1)
    is_boundary = np.ones(len(places) + 1, bool)
    np.not_equal(sorted_indices[1:], sorted_indices[:-1], out=is_boundary[1:-1])
    (starts,), (duplicates,) = (
        is_boundary[:-1].nonzero(),
        (~(is_boundary[:-1] & is_boundary[1:])).nonzero(),
    )
    sums = rows.take(order.take(starts), axis=0)
    terms = rows.take(order.take(duplicates), axis=0).astype(np.float64)
    # View as complex numbers to add two columns per operation.
    terms = terms if rows.shape[1] % 2 else terms.view(np.complex128)
    duplicate_sums = np.add.reduceat(
        terms, np.flatnonzero(is_boundary.take(duplicates))
    ).view(np.float64)
    _set_rows(
        sums,
        np.flatnonzero(~is_boundary[1:].take(starts)),
        duplicate_sums.astype(rows.dtype),
    )
    return _SparseRows(sorted_indices.take(starts), sums)
