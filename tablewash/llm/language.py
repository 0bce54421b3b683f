"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its
subwords are the hashed byte 2-, 3- and 4-grams of lower-cased words, including word boundaries.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewash.llm.arrays import lengths_to_segment_ids, to_struct_array
from tablewash.llm.execution import apply_text_udf
from tablewash.llm.sampling import balanced_sample, sample_excerpt
from tablewash.llm.words import LOWER_ALPHABETIC, SPACE, text_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TILE_BYTES = 8192
_BATCH_SNIPPETS = 64
_MAX_SNIPPET_WORDS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Averaging and the output layer are both linear, so ``votes`` stores each hash bucket's
    embedding premultiplied by the output weights. Two extra columns flag whether the bucket was
    seen in training and whether it represents a valid subword. The logits of a text with ``n``
    subwords are scaled by ``sharpness * n ** growth``.
    """

    languages: tuple[str, ...]
    votes: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, fraction of subwords seen in training, and subword count."""
        data, offsets = _normalize_texts(texts)
        sums = np.zeros((len(texts), self.votes.shape[1]))
        for start in range(0, offsets[-1], _TILE_BYTES):
            stop = min(start + _TILE_BYTES, offsets[-1])
            byte_scores = self.votes.take(
                _hash_subwords(data, start, stop), axis=0
            ).sum(axis=0)
            first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
            segment_starts = np.maximum(offsets[first : last + 1] - start, 0)
            sums[first : last + 1] += np.add.reduceat(byte_scores, segment_starts)
        counts = np.maximum(sums[:, -1], 1)
        return sums[:, :-2] / counts[:, None], sums[:, -2] / counts, counts

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each text."""
        logits, coverage, counts = self.evidence(texts)
        probs = _softmax(logits * (self.sharpness * counts**self.growth)[:, None])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(labels != UNDETERMINED, probs.max(axis=1), 0.0)
        is_uncertain = (scores < min_score) | (coverage < self.min_familiarity)
        return to_struct_array(
            lang_pred=labels,
            score=scores,
            rejected=is_uncertain | (labels == UNDETERMINED),
        )


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    max_chars: int = 2000,
    dimensions: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a sample of the documents.

    The sample has at most ``max_documents`` texts, balanced across languages, each limited to
    about ``max_chars`` characters. A fifth is held out to calibrate the scores and the rejection
    threshold. Rows without a language or without words are ignored; if no rows remain, the model
    always predicts ``und``.
    """
    labelled_df = docs.select(
        "doc_id", col("lang").cast("string"), sample_excerpt(max_chars)
    )
    sample_df, _ = balanced_sample(labelled_df, "lang", max_documents, seed)
    rows = sorted((lang, text) for _, lang, text in sample_df.collect() if text.strip())
    if not rows:
        return LanguageModel(
            (UNDETERMINED,), np.zeros((1 << _BUCKET_BITS, 3), np.float32)
        )

    languages = tuple(sorted({lang for lang, _ in rows}))
    train_set, holdout_set = [], []
    for lang, group in itertools.groupby(rows, key=lambda row: row[0]):
        for i, (_, text) in enumerate(group):
            (holdout_set if i % 5 == 4 else train_set).append(
                (languages.index(lang), text)
            )
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages, _fit(train_set, len(languages), dimensions, steps, rng)
    )
    return _calibrate(model, holdout_set or train_set, rng)


def predict_language(model: LanguageModel, min_score: float = 0.6) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each row's full ``text``.

    ``score`` is the calibrated probability that ``lang_pred`` is correct; ties are broken by
    language name. A text is rejected if its score is below ``min_score``, or if its subword
    coverage is far lower than that of the calibration texts, as with a script not seen in
    training. A text that is null or has no letters is labelled ``und``, scores 0 and is rejected.
    """
    return apply_text_udf(
        lambda texts: model.predict(texts, min_score),
        "lang_pred string, score double, rejected boolean",
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for every row, including duplicates."""
    predictions_df = docs.select(
        "doc_id", predict_language(model, min_score).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Drop rows whose language prediction is rejected, leaving the columns unchanged."""
    return docs.filter(~predict_language(model, min_score)["rejected"])


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return lower-cased, space-delimited words with trailing padding, and the text offsets."""
    data, offsets = text_bytes(pc.utf8_lower(texts), margin=b" ")
    return data.translate(LOWER_ALPHABETIC) + b"   ", offsets


def _hash_subwords(data: bytes, start: int, stop: int) -> np.ndarray:
    """Hash the 2-, 3- and 4-gram at each byte to a bucket, or to 0 if it runs outside its word."""
    four_grams = np.ndarray(stop - start, "<u4", data, start, strides=1).copy()
    in_word = np.frombuffer(data, np.uint8, stop - start + 2, start) != SPACE
    first = in_word[:-2]
    second = in_word[1:-1]
    third = in_word[2:]
    buckets = np.stack([four_grams & 0xFFFF, four_grams & 0xFFFFFF, four_grams])
    buckets *= _HASH_MULTIPLIER
    buckets >>= 32 - _BUCKET_BITS
    buckets *= np.stack([first | second, second, second & third])
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_snippets(
    examples: Sequence[tuple[int, str]],
    count: int,
    max_words: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, pa.Array]:
    """Sample labels and random word spans, favouring short spans, which are harder to classify."""
    labels, texts = [], []
    for example_draw, start_draw, length_draw in rng.random((count, 3)).tolist():
        label, text = examples[int(example_draw * len(examples))]
        start = text.rfind(" ", 0, int(start_draw * len(text))) + 1
        n_words = int(max_words**length_draw)
        labels.append(label)
        texts.append(" ".join(text[start:].split(maxsplit=n_words)[:n_words]))
    return np.array(labels), pa.array(texts)


def _fit(
    examples: Sequence[tuple[int, str]],
    n_classes: int,
    dimensions: int,
    steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize cross-entropy with stochastic gradient descent and return the ``votes`` matrix."""
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, n_classes)).astype(
        np.float32
    )
    for learning_rate in np.linspace(2.0, 0, steps, endpoint=False, dtype=np.float32):
        labels, texts = _sample_snippets(
            examples, _BATCH_SNIPPETS, _MAX_SNIPPET_WORDS, rng
        )
        buckets, freqs = _build_ngram_bags(texts)
        # These products are too small to justify the threading overhead of ``@``.
        mean_embeddings = np.einsum("tb,bd->td", freqs, embeddings[buckets])
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        embeddings[buckets] -= learning_rate * np.einsum(
            "tb,td->bd", freqs, errors @ weights.T
        )
        weights -= learning_rate / len(labels) * (mean_embeddings.T @ errors)
    is_subword = np.arange(len(embeddings)) > 0
    return np.column_stack([embeddings @ weights, embeddings.any(axis=1), is_subword])


def _build_ngram_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a small batch's distinct buckets and a matrix of their relative frequency per text."""
    data, offsets = _normalize_texts(texts)
    hashes = _hash_subwords(data, 0, offsets[-1])
    rows = np.broadcast_to(lengths_to_segment_ids(np.diff(offsets)), hashes.shape)[
        hashes > 0
    ]
    buckets, columns = np.unique(hashes[hashes > 0], return_inverse=True)
    counts = np.bincount(
        rows * len(buckets) + columns, minlength=len(texts) * len(buckets)
    )
    counts = counts.reshape(len(texts), len(buckets)).astype(np.float32)
    return buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[int, str]], rng: np.random.Generator
) -> LanguageModel:
    """Set the maximum-likelihood logit scaling and coverage threshold from held-out snippets."""
    labels, texts = _sample_snippets(examples, 2000, 8 * _MAX_SNIPPET_WORDS, rng)
    logits, coverage, counts = model.evidence(texts)

    def negative_log_likelihood(scaling: tuple[float, float]) -> float:
        probs = _softmax(logits * (scaling[0] * counts ** scaling[1])[:, None])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-6).sum()

    scaling_grid = itertools.product(
        np.geomspace(1 / 16, 8, 15), (0, 0.25, 0.5, 0.75, 1)
    )
    scale, exponent = min(scaling_grid, key=negative_log_likelihood)
    min_coverage = np.quantile(coverage, 0.1) / 2
    return replace(
        model, sharpness=scale, growth=exponent, min_familiarity=min_coverage
    )
