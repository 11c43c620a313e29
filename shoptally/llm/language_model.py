"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Training takes one shuffle for the vocabulary and one per order, from the highest down. Counts are pre-aggregated in
each task and then hash-partitioned on the full n-gram, so frequent words or contexts do not cause skew. No n-grams
are pruned. Scoring needs no shuffle: workers memory-map the sorted hash arrays.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptally.llm.arrays import hash_columns, offsets_to_run_ids
from shoptally.llm.hash_arrays import HashArray, distribute_to_executors, write_shard
from shoptally.llm.partial_counts import FAN_OUT, PAYLOAD_SCHEMA, PartialCounts
from shoptally.llm.runtime import save, text_bytes, prepare_texts
from shoptally.llm.texts import Texts, rebatch_by_bytes
from shoptally.session import scratch_folder
from shoptally.sources.files import Folder

NGRAMS_PER_SHARD = 600_000

_START_ID, _UNKNOWN_ID, _FIRST_WORD_ID = range(3)
_END_HASH = 0
_TEXT_BYTES_PER_NEW_WORD = 32
_BLOCK_BYTES = 3 * 2**20

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class NgramLevel:
    """Counts for the n-grams of one order.

    Each n-gram stores its count (below the highest order, the continuation count of distinct preceding words). As a
    context, it also stores the sum of its extensions' counts and how many of those are 1, 2 and 3+. ``tally`` is the
    sum of all counts followed by the counts of counts for 1, 2, 3, 4 and 5+.
    """

    grams: HashArray
    tally: Sequence[int]

    @property
    def discounts(self) -> np.ndarray:
        """Discounts for counts of 0, 1, 2 and 3+, falling back to half the count if data is too sparse to estimate."""
        n = self.tally
        base_discount = n[1] / max(n[1] + 2 * n[2], 1)
        estimates = [
            k - (k + 1) * base_discount * n[k + 1] / n[k] if n[k] else 0
            for k in (1, 2, 3)
        ]
        return np.array(
            [
                0,
                *(
                    value if 0 < value < k else k / 2
                    for k, value in enumerate(estimates, 1)
                ),
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary of token ids and counts, plus one level per n-gram order, starting with unigrams."""

    vocabulary: HashArray
    train_tokens: int
    distinct_tokens: int
    levels: Sequence[NgramLevel]


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    grams_per_shard: int = NGRAMS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count the n-grams in all texts and write them to shared storage.

    Every row is counted, including duplicates and rows with a null ``doc_id``. Empty input produces a model with only
    the unknown token. ``grams_per_shard`` and ``fan_out`` control partitioning and do not affect the model.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = prepare_texts(documents).select("text")
    num_word_shards = (
        text_bytes(texts) // (_TEXT_BYTES_PER_NEW_WORD * grams_per_shard) + 1
    )
    word_counts = _count_words(
        texts, PartialCounts(num_word_shards, fan_out, length=1, width=1)
    )
    highest_order_counts = PartialCounts(
        word_counts.tally[0] // grams_per_shard + 1, fan_out, length=order, width=1
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            ids, _, offsets = _token_ids(batch, word_counts.grams)
            ngrams = _build_ngrams(ids, offsets, order).compress(
                ids != _START_ID, axis=1
            )
            yield highest_order_counts.send(ngrams, [np.ones_like(ngrams[0])])

    payloads = texts.mapInArrow(count_ngrams, PAYLOAD_SCHEMA)
    levels = []
    for length in range(order, 0, -1):
        payloads, level = _store_level(
            payloads,
            (
                highest_order_counts
                if length == order
                else _lower_order_counts(highest_order_counts, length)
            ),
        )
        levels.insert(0, level)
    return LanguageModel(
        word_counts.grams, word_counts.tally[0], sum(word_counts.tally[1:]), levels
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row's log10 probability as ``score``, along with its per-token ``perplexity``.

    ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10 probability under a unigram baseline
    with add-one smoothing. Out-of-vocabulary words map to a single unknown token. An empty text has only the end token.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            ids, counts, offsets = _token_ids(batch, local_model.vocabulary)
            unigram_probs = (counts + 1) / (
                local_model.train_tokens + local_model.distinct_tokens + 1
            )
            log_probs = np.log10(
                [unigram_probs, _probabilities(local_model, ids, offsets)]
            )
            log_probs[:, offsets[:-1]] = 0
            base_scores, scores = np.add.reduceat(log_probs, offsets[:-1], axis=1)
            num_known = np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64)
            columns = [
                batch["doc_id"],
                np.diff(offsets) - 1,
                num_known,
                base_scores,
                scores,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    scored = prepare_texts(documents).mapInArrow(score_batches, _SCORES_SCHEMA)
    return scored.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _probabilities(
    model: LanguageModel, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each token's probability, interpolating from the uniform distribution up to the highest order."""
    ngrams = _build_ngrams(ids, offsets, len(model.levels))
    probs = np.full(len(ids), 1 / (model.distinct_tokens + 1))
    unigram_stats = model.levels[0].tally
    context_stats = (*unigram_stats[:3], sum(unigram_stats[3:]))
    for length, level in enumerate(model.levels, 1):
        counters = level.grams.find(hash_columns(ngrams[-length:]))
        discounts = level.discounts
        count, (total, n1, n2, n3_plus) = counters[0, 1:], context_stats
        backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        smoothed_count = (
            count - discounts[np.minimum(count, 3)] + backoff_mass * probs[1:]
        )
        np.divide(smoothed_count, total, out=probs[1:], where=total > 0)
        context_stats = counters[1:, :-1]
    return probs


def _token_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.of(pc.ascii_lower(batch["text"]))
    words = texts.words()
    hashes = np.insert(
        texts.hashes(words.starts, words.ends), words.bounds[1:], _END_HASH
    )
    return hashes, words.bounds + np.arange(len(words.bounds))


def _token_ids(
    batch: pa.RecordBatch, vocabulary: HashArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, their training counts and per-text offsets, with a start token prepended to each text."""
    hashes, offsets = _token_hashes(batch)
    encoded = pc.dictionary_encode(hashes)
    vocab_entries = vocabulary.find(hash_columns([np.asarray(encoded.dictionary)]))
    ids, counts = (column[np.asarray(encoded.indices)] for column in vocab_entries)
    ids = np.insert(
        np.where(counts > 0, ids, _UNKNOWN_ID), offsets[:-1], _START_ID
    ).view(np.uint64)
    return ids, np.insert(counts, offsets[:-1], 0), offsets + np.arange(len(offsets))


def _build_ngrams(ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Build the n-gram ending at each token, as one array per n-gram position, left-padded with start tokens."""
    positions = np.arange(len(ids))
    starts = offsets[offsets_to_run_ids(offsets)]
    return np.stack(
        [ids[np.maximum(positions - lag, starts)] for lag in reversed(range(order))]
    )


def _count_words(texts: DataFrame, partials: PartialCounts) -> NgramLevel:
    folder = _new_folder(texts)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            words, counts = (
                np.asarray(column)
                for column in pc.value_counts(_token_hashes(batch)[0]).flatten()
            )
            yield partials.send(words[None], [counts])

    def write_vocab_shard(table: pa.Table) -> pa.Table:
        shard, (hashes, _, (counts,)) = table["shard"][0].as_py(), partials.receive(
            table
        )
        # Frequent words get small ids, which makes the n-grams compress well.
        ids = (
            np.argsort(np.argsort(counts, kind="stable")[::-1]) * partials.shards
            + shard
            + _FIRST_WORD_ID
        )
        filename = write_shard(
            folder, hashes, np.stack([ids.view(np.uint64), counts]), whole_hashes=True
        )
        return pa.Table.from_batches([_shard_metadata(shard, filename, counts)])

    shard_results = partials.by_shard(
        texts.mapInArrow(compute_partial_counts, PAYLOAD_SCHEMA)
    ).applyInArrow(write_vocab_shard, PAYLOAD_SCHEMA)
    return _collect_level(
        save(shard_results, "word-counts"), folder, partials.shards, width=2
    )


def _store_level(
    payloads: DataFrame, partials: PartialCounts
) -> tuple[DataFrame, NgramLevel]:
    """Write the n-grams of one order and emit partial suffix and context counts for the next lower order."""
    folder = _new_folder(payloads)
    lower_order = _lower_order_counts(partials, partials.length - 1)

    def write_ngram_shard(table: pa.Table) -> pa.Table:
        shard, (hashes, ngrams, counters) = table["shard"][0].as_py(), partials.receive(
            table
        )
        batches = [
            _shard_metadata(shard, write_shard(folder, hashes, counters), counters[0])
        ]
        ngrams = ngrams.compress(counters[0] > 0, axis=1)
        counts = counters[0][counters[0] > 0]
        if lower_order.length:
            batches.append(
                lower_order.send(ngrams[1:], [np.ones_like(counts)], sender=shard)
            )
            context_stats = [counts, counts == 1, counts == 2, counts > 2]
            batches.append(
                lower_order.send(
                    ngrams[:-1], context_stats, first_counter=1, sender=shard
                )
            )
        return pa.Table.from_batches(batches)

    shard_results = save(
        partials.by_shard(payloads).applyInArrow(write_ngram_shard, PAYLOAD_SCHEMA),
        "gram-counts",
    )
    return shard_results.filter("parcel IS NOT NULL"), _collect_level(
        shard_results, folder, partials.shards, partials.width
    )


def _lower_order_counts(partials: PartialCounts, length: int) -> PartialCounts:
    return replace(partials, length=length, width=5)


def _new_folder(df: DataFrame) -> str:
    folder = Folder(df.sparkSession, scratch_folder(df.sparkSession, "language-model"))
    folder.make(".")
    return folder.qualified_path


def _collect_level(
    shard_results: DataFrame, folder: str, num_shards: int, width: int
) -> NgramLevel:
    """Collect one metadata row per shard, distribute the shard files to the executors and build the level."""
    metadata_rows = (
        shard_results.filter("file IS NOT NULL")
        .select("shard", "file", "tally")
        .collect()
    )
    distribute_to_executors(shard_results.sparkSession, folder)
    count_stats = [sum(row.tally[i] for row in metadata_rows) for i in range(6)]
    files = {row.shard: row.file for row in metadata_rows}
    return NgramLevel(HashArray(folder, num_shards, files, width), count_stats)


def _shard_metadata(shard: int, filename: str, counts: np.ndarray) -> pa.RecordBatch:
    count_stats = [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5).view(np.int64), minlength=6)[1:].tolist(),
    ]
    return pa.record_batch(
        {
            "shard": [shard],
            "parcel": pa.nulls(1, pa.binary()),
            "file": [filename],
            "tally": [count_stats],
        }
    )
