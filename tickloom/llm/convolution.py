"""A CNN text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence Classification".

A word's embedding is the sum of three rows of a hashed embedding table: two for the word, so that a single hash
collision does not make two words identical, and one for its stem. Filters of several widths are convolved over the
full text, followed by global max pooling and a logistic output layer.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.common.runs import run_length_encode, run_ids, run_starts
from tickloom.llm.common.words import split_on_non_letters

_TABLE_ROWS = 1 << 20
_DIMENSIONS = 8
_STEM_BYTES = 5
_WIDTHS = np.repeat([1, 2, 3], 8)
_TAPS = int(_WIDTHS.max())
_WORDS_AT_ONCE = 1 << 14

_BATCH_TEXTS = 32
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.02
_UNKNOWN_WORD_SHARE = 0.1


class TextCNN(NamedTuple):
    """Model parameters. ``kernels`` has shape (taps, filters, dimensions); taps beyond a filter's width are zero."""

    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts with no words are scored by the intercept alone."""
        pooled = _max_pool(self, *embedding_indices(texts))[0].astype(np.float64)
        return _sigmoid((pooled * self.weights).sum(axis=1) + self.intercept)


def embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the three embedding table indices for each word, and the word count per text."""
    words = split_on_non_letters(texts)
    hashes = words.hashes()
    rows = np.column_stack(
        [
            part.astype(np.int32)
            for part in (hashes, hashes >> 32, words.hashes(_STEM_BYTES))
        ]
    )
    return rows & (_TABLE_ROWS - 1), words.per_text


def fit_network(
    texts: list[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
) -> TextCNN:
    """Minimise logistic loss over ``steps`` random mini-batches of texts encoded by :func:`embedding_indices`.

    The filters and output layer are trained with Adam, the embeddings with plain SGD. If either class is missing,
    training is skipped and every text is scored with the smoothed positive rate, which is below 0.5 for empty input.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    if len(set(labels.tolist())) < 2:
        network.weights[:] = 0
        network.intercept[:] = np.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
        )
        return network
    dense_params = network[1:]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in dense_params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=_BATCH_TEXTS)
        # Word dropout stops the network from memorising a text by a word that is unique to it.
        batch_texts = [
            texts[index][rng.random(len(texts[index])) >= _UNKNOWN_WORD_SHARE]
            for index in batch
        ]
        rows, embedding_grads, dense_grads = _compute_gradients(
            network, batch_texts, labels[batch]
        )
        lr_decay = 1 - (step - 1) / steps
        np.subtract.at(
            network.embeddings,
            rows,
            _EMBEDDING_RATE * lr_decay * embedding_grads[:, None],
        )
        for param, m, v, grad in zip(
            dense_params, first_moments, second_moments, dense_grads
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= (
                _DENSE_RATE
                * lr_decay
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _init_network(
    texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCNN:
    """Initialise the first embedding dimension to each row's smoothed log odds of label 1, weighted by every filter.

    With max pooling, only a text's highest-scoring window receives a gradient. Under random initialisation, that
    window would rarely contain the few informative words among thousands.
    """
    doc_freqs = np.zeros((2, _TABLE_ROWS), np.float32)
    for rows, label in zip(texts, labels):
        doc_freqs[label, rows.ravel()] += 1
    expected = doc_freqs[0] * (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + 1)
    log_odds = np.log(np.maximum(doc_freqs[1], 1) / (expected + 1)).clip(0)
    embeddings = np.zeros((_TABLE_ROWS, _DIMENSIONS), np.float32)
    embeddings[:, 0] = log_odds / max(log_odds.max(), 1)

    kernels = rng.normal(0, 0.1, (_TAPS, len(_WIDTHS), _DIMENSIONS))
    kernels[:, :, 0] += 1 / _WIDTHS
    dense_params = (
        kernels * _tap_mask(),
        -rng.uniform(0, 1.5, len(_WIDTHS)),
        np.full(len(_WIDTHS), 0.3),
        np.full(1, -3),
    )
    return TextCNN(embeddings, *(param.astype(np.float32) for param in dense_params))


def _tap_mask() -> np.ndarray:
    return (np.arange(_TAPS)[:, None] < _WIDTHS)[:, :, None]


def _embed(network: TextCNN, rows: np.ndarray) -> np.ndarray:
    return sum(
        network.embeddings.take(rows[..., part], axis=0)
        for part in range(rows.shape[-1])
    )


def _max_pool(
    network: TextCNN, rows: np.ndarray, lengths: np.ndarray, locate: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum ReLU activation per text and, if ``locate`` is set, its window's start index.

    Words are processed in overlapping slices, so memory use does not depend on text length.
    """
    text_ids = run_ids(lengths)
    pooled = np.zeros((len(lengths), len(_WIDTHS)), np.float32)
    positions = np.zeros(pooled.shape, np.int64)
    for start in range(0, len(rows), _WORDS_AT_ONCE):
        word_slice = slice(start, start + _WORDS_AT_ONCE + _TAPS - 1)
        vectors = _embed(network, rows[word_slice])
        slice_text_ids = text_ids[word_slice]
        activations = network.kernels[0] @ vectors.T + network.biases[:, None]
        for tap in range(1, _TAPS):
            in_same_text = slice_text_ids[tap:] == slice_text_ids[:-tap]
            activations[:, :-tap] += (
                network.kernels[tap] @ (vectors[tap:] * in_same_text[:, None]).T
            )
        activations = activations[:, :_WORDS_AT_ONCE]
        distinct_ids, spans = run_length_encode(slice_text_ids[:_WORDS_AT_ONCE])
        slice_max = np.maximum.reduceat(activations, run_starts(spans), axis=1).T
        if locate:
            slice_argmax = [
                offset + activations[:, offset : offset + span].argmax(axis=1)
                for offset, span in zip(run_starts(spans), spans)
            ]
            positions[distinct_ids] = np.where(
                slice_max > pooled[distinct_ids],
                start + np.array(slice_argmax),
                positions[distinct_ids],
            )
        pooled[distinct_ids] = np.maximum(pooled[distinct_ids], slice_max)
    return pooled, positions


def _compute_gradients(
    network: TextCNN, texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list]:
    """Backpropagate the mean loss.

    Return the embedding indices of the pooled words, the gradient for each word, and the dense parameter gradients.
    """
    rows = np.concatenate(texts)
    lengths = np.fromiter(map(len, texts), int)
    pooled, positions = _max_pool(network, rows, lengths, locate=True)
    logit_grads = (
        _sigmoid(pooled @ network.weights + network.intercept) - labels
    ) / len(labels)
    activation_grads = logit_grads[:, None] * network.weights * (pooled > 0)

    word_indices = positions + np.arange(_TAPS)[:, None, None]
    is_active = (
        (pooled > 0)
        & (word_indices < np.cumsum(lengths)[:, None])
        & _tap_mask().transpose(0, 2, 1)
    )
    tap_ids, text_ids, filter_ids = np.nonzero(is_active)
    pooled_rows = rows[word_indices[is_active]]
    upstream_grads = activation_grads[text_ids, filter_ids][:, None]
    kernel_grads = np.zeros(network.kernels.shape)
    np.add.at(
        kernel_grads,
        (tap_ids, filter_ids),
        upstream_grads * _embed(network, pooled_rows),
    )
    embedding_grads = (upstream_grads * network.kernels[tap_ids, filter_ids]).astype(
        np.float32
    )
    return (
        pooled_rows,
        embedding_grads,
        [
            kernel_grads,
            activation_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ],
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
