"""Toxicity scoring by positive-unlabelled (PU) learning, which needs no negative examples.

Unlabelled text is a mixture: a known fraction (the class prior) is toxic and the rest is not. The
loss on negatives can therefore be estimated as the loss on unlabelled text minus the prior times
the loss on toxic text. A flexible model can drive that estimate below zero by overfitting, so
non-negative PU learning (Kiryo et al., 2017) takes a gradient ascent step whenever that happens.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.arrays import (
    Batches,
    strings_to_buffers,
    prefix_hashes,
    slice_batches,
    split_words,
    buffers_to_strings,
)
from verdigrid.llm.frames import bounded_sample, select_texts
from verdigrid.llm.learning import Adam, sigmoid
from verdigrid.operators.skew import materialize_for_join

# Features are the whole word (None) and its prefixes of these byte lengths, robust to inflection.
_STEM_LENGTHS = (None, *range(4, 11))
_TEXT_BATCH_SIZE = 512
# Log-likelihood ratio a feature must exceed. One word in a few hundred does so by chance.
_MIN_EVIDENCE = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the classifier."""

    sample_size: int = 10_000
    """Maximum number of texts sampled from each of the toxic and unlabelled sets."""
    max_cues: int = 2048
    """Maximum number of word and stem features. Those most associated with toxicity are kept."""
    steps: int = 600
    batch_size: int = 256
    learning_rate: float = 0.1
    sparsity: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic model over binary features. ``cues`` holds their word and stem hashes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def estimate_toxic_prior(documents: DataFrame, labels: DataFrame) -> float:
    """Estimate the class prior as the toxic fraction of distinct texts with a labelled ``doc_id``.

    Duplicates count once, as in training, and a text is toxic if any duplicate has ``toxic`` = 1.
    Null labels and labels without a matching document are ignored. Returns 0 if no labels remain.
    """
    any_toxic = F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    doc_labels = materialize_for_join(labels.groupBy("doc_id").agg(any_toxic))
    hashes = select_texts(documents).select("doc_id", F.xxhash64("text").alias("hash"))
    text_labels = hashes.join(doc_labels, "doc_id").groupBy("hash").agg(any_toxic)
    return text_labels.agg(F.avg("toxic")).first()[0] or 0.0


def fit_toxicity_classifier(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityClassifier:
    """Train a classifier on two DataFrames of ``doc_id`` and ``text``, each deduplicated by text.

    ``prior`` is therefore the toxic fraction of the distinct texts in ``unlabelled``, not of its
    rows; see :func:`estimate_toxic_prior`. Null texts are treated as empty. If either input is
    empty or no feature is selected, the model predicts the prior for every text. Ties in feature
    selection go to the smaller hash.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    combined = select_texts(toxic, F.lit(True).alias("toxic")).union(
        select_texts(unlabelled, F.lit(False))
    )
    sample = bounded_sample(combined.drop("doc_id"), settings.sample_size, per="toxic")
    features = _select_features(sample, settings.max_cues)
    if not len(features):
        return ToxicityClassifier(features, np.zeros(0), math.log(prior / (1 - prior)))

    def encode_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_rows=_TEXT_BATCH_SIZE):
            bits = [
                row.tobytes()
                for row in np.packbits(
                    _presence_matrix(batch["text"], features), axis=1
                )
            ]
            yield batch.select(["draw", "toxic"]).append_column("bits", pa.array(bits))

    encoded = sample.mapInArrow(
        encode_features, "draw bigint, toxic boolean, bits binary"
    ).toArrow()
    encoded = encoded.sort_by("draw")
    bits = strings_to_buffers(encoded["bits"].combine_chunks())[0].reshape(
        encoded.num_rows, -1
    )
    presence = np.unpackbits(bits, axis=1, count=len(features))
    is_toxic = encoded["toxic"].to_numpy()
    weights, bias = minimise_non_negative_risk(
        presence[is_toxic], presence[~is_toxic], prior, settings
    )
    return ToxicityClassifier(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(documents: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row of ``doc_id`` and ``text``.

    Texts are not truncated, and no shuffle is needed. A null or empty text gets the minimum score,
    that of a text with no matching features. Null ids and duplicate rows are scored like any other
    row. Empty input gives empty output. Other columns are ignored.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_rows=_TEXT_BATCH_SIZE):
            weighted_sums = (
                _presence_matrix(batch["text"], classifier.cues) @ classifier.weights
            )
            scores = sigmoid(weighted_sums + classifier.bias)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def minimise_non_negative_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to the feature matrices, using the sigmoid loss.

    The risk is ``prior * (1 - pos_mean) + max(0, unl_mean - prior * pos_mean)``, where ``pos_mean``
    and ``unl_mean`` are the mean scores of positive and unlabelled rows. If the second term is
    negative before clipping, the step increases that term instead of reducing the risk.
    """
    rng = np.random.default_rng(settings.seed)
    optimiser = Adam(np.zeros(positive.shape[1] + 1))
    weights = optimiser.weights[:-1]
    bias = optimiser.weights[-1:]

    def evaluate_batch(rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score of a random mini-batch, and its gradient."""
        batch = rows[rng.permutation(len(rows))[: settings.batch_size]].astype(
            np.float64
        )
        scores = sigmoid(batch @ weights + bias)
        logit_grads = scores * (1 - scores) / len(batch)
        return scores.mean(), np.append(logit_grads @ batch, logit_grads.sum())

    for step in range(settings.steps):
        (pos_mean, pos_grad), (unl_mean, unl_grad) = evaluate_batch(
            positive
        ), evaluate_batch(unlabelled)
        neg_risk_grad = unl_grad - prior * pos_grad
        if unl_mean - prior * pos_mean >= 0:
            gradient = neg_risk_grad - prior * pos_grad
        else:
            gradient = -neg_risk_grad
        gradient[:-1] += settings.sparsity * prior
        optimiser.step(gradient, settings.learning_rate * (1 - step / settings.steps))
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes (one row per stem length) and each token's word and text index."""
    data, offsets = strings_to_buffers(pc.utf8_lower(texts))
    byte_map = [
        code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
    ]
    words, rows = split_words(
        buffers_to_strings(np.array(byte_map, np.uint8).take(data), offsets)
    )
    words = words.dictionary_encode()
    hashes = prefix_hashes(words.dictionary, _STEM_LENGTHS).view(np.int64)
    hashes[0] = ~hashes[0]
    return hashes, words.indices.to_numpy(), rows


def _presence_matrix(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which features occur in each text."""
    hashes, word_ids, rows = _word_features(texts)
    columns = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    columns = columns.reshape(hashes.shape)
    has_feature = (columns >= 0).any(axis=0)[word_ids]
    presence = np.zeros((len(texts), len(features) + 1), bool)
    presence[rows[has_feature], columns[:, word_ids[has_feature]]] = True
    return presence[:, :-1]


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the words and stems that are significantly over-represented in toxic texts."""
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)

    def count_doc_freqs(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=2 << 20):
            hashes, word_ids, rows = _word_features(batch["text"])
            features, feature_ids = np.unique(hashes, return_inverse=True)
            pairs = np.sort(
                rows << 32 | feature_ids.reshape(hashes.shape)[:, word_ids], axis=None
            )
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
            doc_freqs = [
                np.bincount(pairs[mask] & 0xFFFFFFFF, None, len(features))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [features, *doc_freqs], ["cue", "toxic", "unlabelled"]
            )

    counts = sample.mapInArrow(
        count_doc_freqs, "cue bigint, toxic bigint, unlabelled bigint"
    ).groupBy("cue")
    counts = counts.agg(*(F.sum(name).alias(name) for name in ("toxic", "unlabelled")))
    doc_freq = F.col("toxic") + F.col("unlabelled")
    toxic_fraction = class_counts[True] / (class_counts[True] + class_counts[False])

    def llr_term(name: str, expected: Column) -> Column:
        return F.coalesce(F.col(name) * F.log(F.col(name) / expected), F.lit(0.0))

    llr = llr_term("toxic", toxic_fraction * doc_freq) + llr_term(
        "unlabelled", (1 - toxic_fraction) * doc_freq
    )
    candidates = counts.filter(
        F.col("toxic") > F.greatest(toxic_fraction * doc_freq, F.lit(1))
    )
    selected = (
        candidates.filter(llr > _MIN_EVIDENCE).orderBy(llr.desc(), "cue").limit(limit)
    )
    return selected.toArrow()["cue"].to_numpy()
