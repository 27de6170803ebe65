"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the byte n-grams (one to four bytes long) shared by two
texts, and is normalised so that a text's kernel with itself is 1. A few hundred training texts
serve as Nystrom landmarks, and a one-vs-rest ridge regression is fitted for each language.
N-grams are stored exactly rather than hashed, so collisions cannot make long texts look similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdigrid.llm.arrays import Batches, as_list, slice_batches
from verdigrid.llm.frames import bounded_sample, clean_text, select_texts

UNDETERMINED = "und"

# N-grams are encoded as uint32. Shorter ones are padded with 0xFF, which never occurs in UTF-8.
_NGRAM_PADDING_MASKS = np.array([[0], [0xFF], [0xFFFF], [0xFFFFFF]], np.uint32)
_NGRAM_BATCH_SIZE = 1 << 14
_TEXT_BATCH_SIZE = 64
_LETTER = r"\p{L}"
# Each training text is augmented with an excerpt of one of these lengths, to handle short inputs.
_EXCERPT_LENGTHS = [12, 24, 48, 96, 192]


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear model: the landmark spectra times the ridge coefficients, one column per language.

    Precomputing this product gives the same outputs as evaluating each text's kernel against every
    landmark and applying the coefficients. ``weights`` has one row per entry in ``ngrams``, the
    sorted landmark vocabulary. ``sharpness`` is the inverse temperature of the softmax.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    sharpness: float


@dataclass(frozen=True)
class Spectra:
    """Sparse, L2-normalised n-gram presence vectors, stored as the sorted n-grams of each text."""

    rows: list[np.ndarray]

    def __getitem__(self, index: int) -> Spectra:
        return Spectra([self.rows[index]])

    def __matmul__(self, other: Spectra) -> np.ndarray:
        """Return the kernel matrix between these texts and those in ``other``."""
        shared_counts = np.zeros((len(self.rows), len(other.rows)))
        for counts, row in zip(shared_counts, self.rows):
            for indices in _split_into_blocks(
                _find_ngram_indices(row, other.ngrams), _NGRAM_BATCH_SIZE
            ):
                presence = np.unpackbits(
                    other._holders[indices], axis=1, count=len(counts)
                )
                counts += presence.sum(axis=0, dtype=np.uint16)
        return shared_counts * np.outer(self.heights, other.heights)

    def times(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights``, indexed by the sorted ``ngrams``. Unknown n-grams add 0."""
        sums = [
            weights.take(_find_ngram_indices(row, ngrams), axis=0).sum(axis=0)
            for row in self.rows
        ]
        return np.stack(sums) * self.heights[:, None]

    def combined(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the transposed spectra times ``coefficients``, with one row per n-gram."""
        weights = np.zeros((len(self.ngrams), coefficients.shape[1]), np.float32)
        for row, scaled_coefficients in zip(
            self.rows, coefficients * self.heights[:, None]
        ):
            weights[_find_ngram_indices(row, self.ngrams)] += scaled_coefficients
        return weights

    @cached_property
    def heights(self) -> np.ndarray:
        return np.array([len(row) for row in self.rows]) ** -0.5

    @cached_property
    def ngrams(self) -> np.ndarray:
        """The sorted, distinct n-grams across all texts."""
        return _unique_sorted(np.concatenate(self.rows))

    @cached_property
    def _holders(self) -> np.ndarray:
        """An inverted index from each n-gram to a bitset of the texts that contain it."""
        bitsets = np.zeros((len(self.ngrams), (len(self.rows) + 7) // 8), np.uint8)
        for i, row in enumerate(self.rows):
            bitsets[_find_ngram_indices(row, self.ngrams), i // 8] |= 128 >> i % 8
        return bitsets


def fit_language_classifier(
    labelled: DataFrame,
    texts_per_language: int = 1500,
    landmarks: int = 512,
    ridge: float = 0.1,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, using up to ``texts_per_language`` rows per label.

    ``doc_id`` is used only for sampling. Rows with a null ``lang`` or no letters are ignored, and
    duplicate rows count once. If no rows remain, the returned classifier has no languages.
    """
    labelled = select_texts(labelled, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    examples = _with_excerpts(bounded_sample(labelled, texts_per_language, per="lang"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    landmark_df = (
        examples.withColumn("turn", rank).orderBy("turn", "lang").limit(landmarks)
    )
    _, rows = _collect_features(
        landmark_df, lambda texts: compute_spectra(texts).rows, np.uint32
    )
    if not rows:
        return LanguageClassifier(
            (), np.zeros(0, np.uint32), np.zeros((0, 0), np.float32), 1.0
        )

    spectra = Spectra(rows)
    labels, kernel = _collect_features(
        examples, lambda texts: compute_spectra(texts) @ spectra, np.float32
    )
    kernel = np.stack(kernel)
    languages, label_ids = np.unique(labels, return_inverse=True)
    eigvals, eigvecs = np.linalg.eigh(spectra @ spectra)
    whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
    targets = np.where(label_ids[:, None] == np.arange(len(languages)), 1.0, -1.0)
    gram = ridge * np.eye(whitening.shape[1])
    moments = 0.0
    for rows, row_targets in zip(
        _split_into_blocks(kernel, 1024), _split_into_blocks(targets, 1024)
    ):
        features = rows @ whitening
        gram = gram + features.T @ features
        moments = moments + features.T @ row_targets
    coefficients = (whitening @ np.linalg.solve(gram, moments)).astype(np.float32)

    weights = spectra.combined(coefficients)
    inv_temperature = _fit_inverse_temperature(kernel @ coefficients, label_ids)
    return LanguageClassifier(
        tuple(languages.tolist()), spectra.ngrams, weights, inv_temperature
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return ``doc_id``, the predicted ``lang_pred`` and its probability ``score`` for each row.

    Reads ``doc_id`` and ``text`` and ignores other columns. Texts are not truncated, and no shuffle
    is required. Texts that are null, empty or have no letters get ``und`` with score 0, as do all
    texts if the classifier has no languages. Ties resolve to the first language in code point
    order. Null ids and duplicate rows are scored like any other. Empty input produces empty output.
    """
    scored = select_texts(documents).select(
        "doc_id", _predict_language(classifier).alias("language")
    )
    return scored.select("doc_id", "language.*")


def filter_by_language(
    documents: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is classified as one of ``languages`` with at least ``min_score``.

    All columns are preserved. ``languages`` defaults to all of the classifier's languages. Texts
    that are null or have no letters are dropped. If the classifier has no languages, all other rows
    are kept.
    """
    if not classifier.languages:
        return documents.filter(clean_text().rlike(_LETTER))
    scored = documents.select(
        F.struct("*").alias("document"), _predict_language(classifier).alias("found")
    )
    is_allowed = F.col("found.lang_pred").isin(list(languages or classifier.languages))
    return scored.filter(is_allowed & (F.col("found.score") >= min_score)).select(
        "document.*"
    )


def _predict_language(classifier: LanguageClassifier) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` computed from the ``text`` column."""
    if not classifier.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    labels = np.array([*classifier.languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], max_rows=_TEXT_BATCH_SIZE
        )
        spectra = (compute_spectra(batch["text"]) for batch in batches)
        logits = np.vstack(
            [chunk.times(classifier.ngrams, classifier.weights) for chunk in spectra]
        )
        probs = _softmax(classifier.sharpness * logits.astype(np.float64))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = labels[np.where(has_letter, probs.argmax(axis=1), -1)]
        columns = pa.array(predictions, pa.string()), pa.array(
            probs.max(axis=1) * has_letter
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so Spark does not inline it into every predicate that uses it.
    return predict.asNondeterministic()(clean_text())


def compute_spectra(texts: pa.Array) -> Spectra:
    """Compute the n-gram spectra of the texts, lower-cased and padded with a space at each end."""
    rows = []
    for text in as_list(pc.utf8_lower(texts).cast(pa.large_binary())):
        windows = np.ndarray(
            len(text) + 2, ">u4", b" " + text + b" \xff\xff\xff", strides=(1,)
        )
        rows.append(
            _unique_sorted(
                _unique_sorted(windows.astype(np.uint32)) | _NGRAM_PADDING_MASKS
            )
        )
    return Spectra(rows)


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])]


def _find_ngram_indices(ngrams: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``ngrams`` in the sorted ``vocabulary``, skipping unknown n-grams."""
    indices = vocabulary.searchsorted(ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]


def _split_into_blocks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def _with_excerpts(sample: DataFrame) -> DataFrame:
    length = F.get(
        F.lit(_EXCERPT_LENGTHS), F.pmod("draw", len(_EXCERPT_LENGTHS)).cast("int")
    )
    start = F.pmod(F.hash("draw"), F.greatest(F.length("text") - length, F.lit(1))) + 1
    text_and_excerpt = F.explode(
        F.array("text", F.substr("text", start, length))
    ).alias("text")
    examples = sample.select("lang", "draw", text_and_excerpt).filter(
        F.col("text").rlike(_LETTER)
    )
    return examples.withColumn("draw", F.xxhash64("draw", "text"))


def _collect_features(
    examples: DataFrame,
    featurise: Callable[[pa.Array], Iterable[np.ndarray]],
    dtype: type,
) -> tuple[list[str], list[np.ndarray]]:
    """Compute features on the executors and collect the language labels and feature rows."""

    def add_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_rows=_TEXT_BATCH_SIZE):
            rows = [row.astype(dtype).tobytes() for row in featurise(batch["text"])]
            yield batch.select(["draw", "lang"]).append_column("row", pa.array(rows))

    records = sorted(
        examples.mapInArrow(
            add_features, "draw bigint, lang string, row binary"
        ).collect()
    )
    rows = [np.frombuffer(record.row, dtype) for record in records]
    return [record.lang for record in records], rows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_inverse_temperature(logits: np.ndarray, label_ids: np.ndarray) -> float:
    """Grid search for the inverse temperature that maximises the training label likelihood."""

    def log_likelihood(scale: float) -> float:
        return np.log(
            _softmax(scale * logits)[np.arange(len(label_ids)), label_ids] + 1e-9
        ).sum()

    return float(max(np.geomspace(1, 16, 17), key=log_likelihood))
