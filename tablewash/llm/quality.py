"""A quality classifier: a byte-level convolutional network, trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tablewash.llm.byte_network import ByteNetwork, fit_network, sigmoid, init_network
from tablewash.llm.execution import store, apply_text_udf
from tablewash.llm.sampling import balanced_sample, sample_excerpt
from tablewash.workspace import release


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 3000,
    max_chars: int = 3072,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on a sample of the documents labelled 0 or 1 in ``labels``.

    The class-balanced sample holds at most ``max_documents`` texts, each limited to about
    ``max_chars`` characters of evenly spaced excerpts. Scores are then calibrated to the class
    priors in the full ``labels`` table.

    Null labels, labels other than 0 or 1, and labels with no matching document are ignored.
    Duplicate rows count once. If either class is missing from the sample, the model predicts a
    constant: the smoothed positive rate, which is 0.5 when there are no labels.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = store(valid_labels.filter("label IN (0, 1)").distinct())
    sampled_labels, sampling_rates = balanced_sample(
        valid_labels, "label", max_documents, seed
    )
    # Safe to broadcast: the sample has at most max_documents rows.
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = examples.select("doc_id", "label", sample_excerpt(max_chars))
    sample = (
        examples.distinct()
        .orderBy("doc_id", "label", "text")
        .limit(max_documents)
        .toArrow()
    )
    release(valid_labels)

    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    rng = np.random.default_rng(seed)
    n_negative, n_positive = np.bincount(targets, minlength=2)
    if not n_negative or not n_positive:
        return init_network(rng)._replace(
            output_bias=np.log([(n_positive + 1) / (n_negative + 1)])
        )
    network = fit_network(texts, targets, steps, rng)
    scale, shift = _fit_platt_scaling(network.logits(texts), targets)
    shift += np.log(sampling_rates[0] / sampling_rates[1])
    return network._replace(
        output=network.output * scale, output_bias=network.output_bias * scale + shift
    )


def predict_quality(model: ByteNetwork) -> Column:
    """Predict the probability of label 1 from the full ``text``. Null text is treated as empty."""
    return apply_text_udf(
        lambda texts: pa.array(sigmoid(model.logits(texts))), "double"
    )


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row, including duplicates. Other columns are ignored."""
    return docs.select("doc_id", predict_quality(model).alias("score"))


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the scale and shift that calibrate the logits to smoothed labels (Platt, 1999)."""
    n_negative, n_positive = np.bincount(labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(hessian, (probs - targets) @ inputs)
    return weights
