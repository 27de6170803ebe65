"""Document scoring with a recurrent language model trained on the full corpus.

Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end token.
The network predicts symbols (word classes). The end token and the most frequent words have
dedicated symbols, and all other words are hashed into shared symbols by prefix. Within a symbol, a
word's probability is proportional to its smoothed corpus count, with mass reserved for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdigrid.llm.arrays import (
    Batches,
    as_list,
    strings_to_buffers,
    sizes_to_offsets,
    prefix_hashes,
    slice_batches,
    split_words,
)
from verdigrid.llm.counting import count_words
from verdigrid.llm.frames import salted_join, select_texts
from verdigrid.llm.gru import END, Gru
from verdigrid.llm.learning import Adam
from verdigrid.workspace import materialize, materialize_with_metrics

SMOOTHING = 0.1

_SPELLING_BYTES = 3
_MAX_VOCAB_WORD_LENGTH = 64
_SLICE_BYTES = 4 << 20
# The longest text determines the number of time steps, so use large batches to amortize that cost.
_SCORING_SLICE_BYTES = 32 << 20
_AVERAGING_FAN_IN = 16

_LOOKUP_SCHEMA = "doc_id bigint, n_tokens bigint, n_listed bigint, listed_logs double, unlisted string"
_SHARD_RESULT_SCHEMA = "shard bigint, tokens bigint, weights binary"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Training makes exactly one pass over the tokens.

    Documents are hash-partitioned into ``periods`` training rounds, and each round into shards of
    at most about ``shard_tokens``. Every shard starts from the same weights and runs ``updates``
    steps of backpropagation truncated to ``window`` tokens, then the shard weights are averaged.
    Training is independent of the number of cores and the input partitioning.
    """

    network: Gru = Gru()
    periods: int = 4
    shard_tokens: int = 1_750_000
    updates: int = 200
    window: int = 16
    learning_rate: float = 0.02
    listed_words: int = 200_000
    """Number of top words whose counts are shipped with each task. All other counts are joined."""
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The top words in descending frequency order, their counts, and the word-to-symbol mapping."""

    words: pa.Array
    counts: np.ndarray
    symbols: int

    @property
    def own_symbols(self) -> int:
        """Number of words with a dedicated symbol. Their symbol ids follow ``END``."""
        return min(len(self.words), self.symbols // 2 - 1)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if out of vocabulary) and its symbol."""
        indices = (
            pc.index_in(words, self.words.cast(words.type)).fill_null(-1).to_numpy()
        )
        first_shared = 1 + self.own_symbols
        buckets = prefix_hashes(words, [_SPELLING_BYTES])[0] % (
            self.symbols - first_shared
        )
        is_dedicated = (indices >= 0) & (indices < self.own_symbols)
        return indices, np.where(
            is_dedicated, 1 + indices, first_shared + buckets.astype(np.int32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the counts of all training words, kept as a distributed DataFrame."""

    network: Gru
    weights: np.ndarray
    vocabulary: Vocabulary
    masses: np.ndarray
    """Sum of the smoothed word counts for each symbol."""
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Count words and train a language model on all rows of ``doc_id`` and ``text``.

    A null or empty text contributes only its end token. Duplicate rows are counted each time, and
    frequency ties are broken by byte order. Empty input gives a uniform distribution over symbols.
    Other columns are ignored.
    """
    texts = select_texts(documents)
    word_counts, metrics = materialize_with_metrics(
        count_words(texts, lambda column: split_words(pc.ascii_lower(column))[0]),
        F.sum("count").alias("words"),
        F.count("*").alias("distinct"),
    )
    candidates = word_counts.filter(F.octet_length("word") <= _MAX_VOCAB_WORD_LENGTH)
    top_words = _get_top_words(candidates, settings.listed_words)
    vocabulary = Vocabulary(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        settings.network.symbols,
    )
    n_docs = documents.count()
    n_tokens = n_docs + (metrics["words"] or 0)
    masses = _symbol_masses(word_counts, vocabulary, n_docs)
    weights = settings.network.initial_weights(masses, settings.seed)
    if n_docs:
        sequences = _encode_symbols(texts, vocabulary)
        sequences = sequences.select(
            "symbols", F.xxhash64("doc_id", "symbols").alias("draw")
        )
        weights = _train_weights(materialize(sequences), weights, n_tokens, settings)
    n_distinct = (n_docs > 0) + (metrics["distinct"] or 0)
    return LanguageModel(
        settings.network,
        weights,
        vocabulary,
        masses,
        word_counts,
        n_docs,
        n_tokens,
        n_distinct,
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row of ``doc_id`` and ``text``.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (unigram baseline with add-0.1 smoothing) and ``score`` (under the model).

    A null or empty text is scored as a single end token. Long texts are not truncated, and the
    hidden state is carried throughout. Null ids and duplicate rows are scored like any other row.
    Empty input gives empty output. Other columns are ignored.
    """
    network = model.network
    weights = model.weights
    vocabulary = model.vocabulary
    log_masses = np.log(model.masses)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        symbols, lengths = _unpack_sequences(batch["symbols"])
        log_probs = network.log_likelihoods(weights, symbols, lengths)
        log_probs -= np.add.reduceat(
            log_masses[symbols], sizes_to_offsets(lengths)[:-1]
        )
        return batch.drop_columns("symbols").append_column(
            "fit", pa.array(log_probs / math.log(10))
        )

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_batches(
            batches, max_bytes=_SCORING_SLICE_BYTES, max_rows=1 << 16
        ):
            chunks = slice_batches([batch], max_bytes=_SLICE_BYTES, max_rows=1 << 14)
            yield score_batch(
                pa.concat_batches(
                    [_lookup_words(chunk, vocabulary) for chunk in chunks]
                )
            )

    scored = select_texts(documents).mapInArrow(
        score_partition, f"{_LOOKUP_SCHEMA}, fit double"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    oov_words = scored.filter("unlisted != ''")
    oov_words = oov_words.select(
        "row", F.explode(F.split("unlisted", " ")).alias("word")
    )
    oov_stats = salted_join(oov_words, model.word_counts, "word", "count").groupBy(
        "row"
    )
    oov_stats = oov_stats.agg(
        F.count("*").alias("n_joined"),
        F.sum(F.log10(F.col("count") + SMOOTHING)).alias("joined_logs"),
    )
    joined = scored.drop("unlisted").join(oov_stats.hint("merge"), "row", "left")
    joined = joined.fillna(0, ["n_joined", "joined_logs"])

    n_seen = F.col("n_listed") + F.col("n_joined")
    log_counts = (
        F.col("listed_logs")
        + F.col("joined_logs")
        + math.log10(model.documents + SMOOTHING)
    )
    log_counts += (F.col("n_tokens") - 1 - n_seen) * math.log10(SMOOTHING)
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    return joined.select(
        "doc_id",
        "n_tokens",
        (n_seen + int(model.documents > 0)).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_counts + F.col("fit")).alias("score"),
    )


def _lookup_words(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Return each text's in-vocabulary totals, space-joined out-of-vocabulary words and symbols."""
    words, row_ids = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    indices, symbols = (
        values[codes] for values in vocabulary.look_up(encoded.dictionary)
    )
    n_rows, in_vocab = batch.num_rows, indices >= 0
    lengths = np.bincount(row_ids, minlength=n_rows)
    n_in_vocab = np.bincount(row_ids[in_vocab], minlength=n_rows)
    log_counts = np.log10(vocabulary.counts + SMOOTHING)[indices[in_vocab]]
    oov_words = pa.LargeListArray.from_arrays(
        sizes_to_offsets(lengths - n_in_vocab), words.filter(~in_vocab)
    )

    terminated = np.full(len(words) + n_rows, END, np.uint16)
    terminated[np.arange(len(words)) + row_ids] = symbols
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths + 1,
            "n_listed": n_in_vocab,
            "listed_logs": np.bincount(row_ids[in_vocab], log_counts, n_rows).astype(
                np.float64
            ),
            "unlisted": pc.binary_join(oov_words, pa.scalar(" ", words.type)),
            "symbols": [
                seq.tobytes()
                for seq in np.split(terminated, np.cumsum(lengths + 1)[:-1])
            ],
        }
    )


def _unpack_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = strings_to_buffers(sequences)
    return data.view(np.uint16), np.diff(offsets) // 2


def _encode_symbols(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, max_bytes=_SLICE_BYTES, max_rows=1 << 14):
            yield _lookup_words(batch, vocabulary).select(["doc_id", "symbols"])

    return texts.mapInArrow(encode_partition, "doc_id bigint, symbols binary")


def _get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words, using a log-count histogram to prefilter before sorting."""
    bucket = F.floor(4 * F.log2("count"))
    min_bucket, n_words = 0, 0
    for min_bucket, bucket_size in sorted(
        word_counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) >= limit:
            break
    return (
        word_counts.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _symbol_masses(
    word_counts: DataFrame, vocabulary: Vocabulary, n_docs: int
) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        masses = np.zeros(vocabulary.symbols)
        for batch in batches:
            _, symbols = vocabulary.look_up(batch["word"])
            masses += np.bincount(
                symbols, batch["count"].to_numpy() + SMOOTHING, len(masses)
            )
        nonzero = np.flatnonzero(masses)
        yield pa.record_batch({"symbol": nonzero, "mass": masses[nonzero]})

    n_dedicated = vocabulary.own_symbols
    vocabulary = Vocabulary(
        pa.concat_arrays([vocabulary.words[:n_dedicated]]), None, vocabulary.symbols
    )
    totals = (
        word_counts.mapInArrow(aggregate_partition, "symbol bigint, mass double")
        .groupBy("symbol")
        .sum("mass")
    )
    masses = np.zeros(vocabulary.symbols)
    masses[END] = n_docs + SMOOTHING
    masses[1 + n_dedicated :] = SMOOTHING
    for symbol, mass in totals.collect():
        masses[symbol] += mass
    return masses


def _train_weights(
    sequences: DataFrame, weights: np.ndarray, n_tokens: int, settings: TrainingSettings
) -> np.ndarray:
    n_shards = math.ceil(n_tokens / (settings.periods * settings.shard_tokens))
    batch_size = math.ceil(
        n_tokens / (settings.periods * n_shards * settings.updates * settings.window)
    )
    full_batch_size = settings.shard_tokens / (settings.updates * settings.window)
    bucket = F.pmod("draw", F.lit(settings.periods * n_shards))
    for period in range(settings.periods):
        # Scale the learning rate by the square root of the batch size and decay it each period.
        lr = settings.learning_rate * math.sqrt(min(1.0, batch_size / full_batch_size))
        lr *= 1 - period / settings.periods
        period_df = sequences.filter(bucket % settings.periods == period)
        period_df = period_df.repartitionById(
            n_shards, F.floor(bucket / settings.periods).cast("int")
        )
        shard_results = _train_shards(
            period_df.sortWithinPartitions("draw"), weights, batch_size, lr, settings
        )
        if averaged := _tree_average_weights(shard_results, n_shards):
            weights = np.frombuffer(averaged, np.float32)
    return weights


def _train_shards(
    shards: DataFrame,
    weights: np.ndarray,
    batch_size: int,
    lr: float,
    settings: TrainingSettings,
) -> DataFrame:
    """Train on each partition for one pass and return the resulting weights per partition."""

    def train_partition(batches: Batches) -> Batches:
        optimizer, n_tokens = Adam(weights.copy()), 0
        for batch in slice_batches(batches, "symbols", 2 * _SLICE_BYTES, 1 << 20):
            symbols, _ = _unpack_sequences(batch["symbols"])
            settings.network.train(optimizer, symbols, batch_size, settings.window, lr)
            shard_id = batch["shard"][0].as_py()
            n_tokens = n_tokens + len(symbols)
        if n_tokens:
            serialized = optimizer.weights.tobytes()
            yield pa.record_batch(
                {"shard": [shard_id], "tokens": [n_tokens], "weights": [serialized]}
            )

    return shards.withColumn("shard", F.spark_partition_id()).mapInArrow(
        train_partition, _SHARD_RESULT_SCHEMA
    )


def _weighted_mean(token_counts: Sequence[int], models: Sequence[bytes]) -> bytes:
    stacked = np.stack([np.frombuffer(model, np.float32) for model in models])
    return (
        np.average(stacked, axis=0, weights=token_counts).astype(np.float32).tobytes()
    )


def _tree_average_weights(shard_results: DataFrame, n_shards: int) -> bytes | None:
    """Average the shard weights by token count, using tree aggregation to bound the fan-in."""

    def average_group(group: pa.Table) -> pa.Table:
        token_counts = group["tokens"].to_pylist()
        mean = _weighted_mean(token_counts, as_list(group["weights"].combine_chunks()))
        return pa.table(
            {
                "shard": group["shard"][:1],
                "tokens": [sum(token_counts)],
                "weights": [mean],
            }
        )

    while n_shards > 2 * _AVERAGING_FAN_IN:
        n_shards = math.ceil(n_shards / _AVERAGING_FAN_IN)
        groups = shard_results.withColumn("shard", F.col("shard") % n_shards).groupBy(
            "shard"
        )
        shard_results = groups.applyInArrow(average_group, _SHARD_RESULT_SCHEMA)
    collected = shard_results.toArrow().sort_by("shard")
    return (
        average_group(collected)["weights"][0].as_py() if collected.num_rows else None
    )
