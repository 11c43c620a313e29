"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

Over the full vocabulary, a few abusive words barely affect cosine similarity, so the nearest neighbours only share
a topic. The vectors are therefore restricted to terms associated with toxicity in the labelled examples. A term is
a lower-cased word, a word prefix (so that inflected forms share features), or a repeat occurrence of either. All
other words are covered by one final dimension, which distinguishes an incidental match in a long text from abuse.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.sql import exprs
from shoptally.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    mix64,
    offsets_to_run_ids,
    to_list_array,
)
from shoptally.llm.block_max import BlockMaxIndex
from shoptally.llm.runtime import save, prepare_texts
from shoptally.llm.texts import (
    Texts,
    rebatch_by_bytes,
    byte_set,
    uint64_windows,
    shingle_hashes,
)
from shoptally.operators.relational import broadcast_if_small, over

_WORD_BYTES = byte_set([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = (4, 5, 6, 7)
_DEDUP_MIN_HASHES = 4
# A term's log-likelihood ratio statistic must be at least this multiple of log(number of examples).
_EVIDENCE_PER_LOG_EXAMPLE = 2
_MIN_ODDS_RATIO = 8
_MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the training sample, which also cap the data collected and broadcast (about 100 MB by default).

    Labelled documents are sampled in id-hash order until there are ``examples`` documents or ``postings``
    distinct (document, term) pairs. ``terms`` caps the vocabulary size, keeping the most discriminative terms.
    """

    examples: int = 50_000
    postings: int = 5_000_000
    terms: int = 8_192


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary, the example index, and the logistic calibration curve that maps votes to probabilities."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def nearest(
        self,
        term_ids: np.ndarray,
        counts: np.ndarray,
        bounds: np.ndarray,
        more: int = 0,
    ) -> Iterator[tuple]:
        """Yield the row indices and similarities of the nearest examples for each term-count vector."""
        weights = _unit_weights(term_ids, counts, bounds, self.idf)
        for start, end in pairwise(bounds.tolist()):
            yield self.index.nearest(
                term_ids[start:end], weights[start:end], self.neighbours + more
            )

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic vote share, weighted by inverse cosine distance and smoothed with one non-toxic vote."""
        weights = 1 / (1 - similarities + _MIN_DISTANCE)
        return float(weights @ self.labels[rows] / (weights.sum() + 1))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of ``labels`` (``doc_id``, ``toxic``), computing IDF over all documents.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. If there
    are no toxic examples, every text gets the same score below 0.5.
    """
    texts = prepare_texts(documents)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("max(int(int(toxic) > 0)) AS toxic"))
    )
    sample = (
        doc_labels.join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(bounds.examples)
    )
    examples = texts.join(broadcast_if_small(save(sample, "example-ids")), "doc_id")
    examples = save(
        examples.groupBy("doc_id", "toxic").agg(*exprs("min(text) AS text")), "examples"
    )
    terms = _select_discriminative_terms(_deduplicate_examples(examples), bounds.terms)
    idf = _inverse_document_frequencies(texts, terms)

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            term_ids, counts, offsets = _term_counts(batch["text"], terms)
            metadata = batch.drop_columns("text")
            yield metadata.append_column(
                "terms", to_list_array(term_ids, offsets)
            ).append_column("counts", to_list_array(counts, offsets))

    vectors = examples.mapInArrow(
        vectorize, "doc_id bigint, toxic int, terms array<bigint>, counts array<bigint>"
    )
    vectors = save(vectors, "example-vectors")
    postings_expr = (
        f"sum(size) {over([], 'xxhash64(doc_id), doc_id', running=True)} AS postings"
    )
    running_totals = (
        vectors.selectExpr("doc_id", "size(terms) AS size")
        .filter("size > 0")
        .selectExpr("doc_id", postings_expr)
    )
    indexed = vectors.join(
        running_totals.filter(f"postings <= {bounds.postings}"), "doc_id", "semi"
    )
    # Sort so that similar examples share blocks, which keeps the per-block maxima low.
    indexed = indexed.orderBy("terms", "counts", "doc_id").toArrow()
    (term_ids, offsets), (counts, _) = from_list_array(
        indexed["terms"]
    ), from_list_array(indexed["counts"])
    index = BlockMaxIndex(
        term_ids, _unit_weights(term_ids, counts, offsets, idf), offsets, len(terms) + 1
    )
    model = ToxicityModel(
        terms,
        idf,
        index,
        np.asarray(indexed["doc_id"]),
        np.asarray(indexed["toxic"]),
        neighbours,
    )
    return replace(model, curve=_calibrate(model, vectors))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, calibrated ``score`` from 0 to 1, and nearest examples as ``evidence``.

    The score depends only on the row's full text. A text with no vocabulary terms, such as an empty one, has no
    evidence and gets the score of the training examples that also had none. Scoring requires no shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in rebatch_by_bytes(batches):
            neighbours = list(
                local_model.nearest(*_term_counts(batch["text"], local_model.terms))
            )
            scores = _logistic(
                np.polyval(
                    local_model.curve,
                    [local_model.vote(*nearest) for nearest in neighbours],
                )
            )
            rows, similarities = map(np.concatenate, zip(*neighbours, strict=True))
            fields = {
                "doc_id": local_model.example_ids[rows],
                "toxic": local_model.labels[rows],
                "similarity": similarities,
            }
            evidence = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                sizes_to_offsets([len(indices) for indices, _ in neighbours]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "evidence": evidence}
            )

    schema = "doc_id bigint, score double, evidence array<struct<doc_id: bigint, toxic: int, similarity: double>>"
    return prepare_texts(documents).mapInArrow(score_batches, schema)


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash (with its lowest bit cleared) and row index of every word and stem."""
    texts = Texts.of(
        pc.replace_substring_regex(pc.utf8_lower(column), _OTHER_SEPARATORS, " ")
    )
    starts, ends, offsets = texts.words(_WORD_BYTES)
    rows = offsets_to_run_ids(offsets)
    prefixes = uint64_windows(texts.data)[starts]
    terms = [(texts.hashes(starts, ends), rows)]
    for size in _STEM_BYTES:
        long_words = np.flatnonzero(ends - starts > size)
        terms.append((mix64(prefixes[long_words] << 64 - 8 * size), rows[long_words]))
    hashes, rows = map(np.concatenate, zip(*terms, strict=True))
    return hashes.view(np.int64) & ~1, rows


def _count_distinct_terms(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a term dictionary, row indices, dictionary indices and counts. Term ``h + 1`` counts repeats of ``h``."""
    encoded = pc.dictionary_encode(hashes)
    keys, counts = np.unique(
        (rows << 32) + 2 * np.asarray(encoded.indices), return_counts=True
    )
    keys = np.append(keys, keys[counts > 1] + 1)
    counts = np.append(counts, counts[counts > 1] - 1)
    return (
        (np.asarray(encoded.dictionary)[:, None] + [0, 1]).ravel(),
        keys >> 32,
        keys & 0xFFFFFFFF,
        counts,
    )


def _term_counts(
    column: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``terms`` in each text, returning term ids, counts and row offsets in CSR layout.

    A text with at least one match also gets its total word and stem count, stored under id ``len(terms)``.
    """
    hashes, all_rows = _hash_terms(column)
    in_vocabulary = np.asarray(pc.is_in(hashes, pa.array(terms & ~1)))
    dictionary, rows, indices, counts = _count_distinct_terms(
        hashes[in_vocabulary], all_rows[in_vocabulary]
    )
    term_ids = np.asarray(pc.index_in(dictionary, pa.array(terms)).fill_null(-1))[
        indices
    ]
    matched_rows = np.unique(rows[term_ids >= 0])
    keys = np.append(
        ((rows << 32) + term_ids)[term_ids >= 0], (matched_rows << 32) + len(terms)
    )
    counts = np.append(counts[term_ids >= 0], np.bincount(all_rows)[matched_rows])
    order = np.argsort(keys)
    return (
        keys[order] & 0xFFFFFFFF,
        counts[order],
        np.searchsorted(keys[order] >> 32, np.arange(len(column) + 1)),
    )


def _unit_weights(
    term_ids: np.ndarray, counts: np.ndarray, bounds: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[term_ids]
    rows = offsets_to_run_ids(bounds)
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples sharing a MinHash and label with a lower ``doc_id``, so duplicates do not bias term selection."""

    def compute_minhashes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            hashes, offsets = shingle_hashes(batch["text"], 5)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for _ in range(_DEDUP_MIN_HASHES):
                hashes = mix64(hashes)
                minhashes = pa.array(
                    np.minimum.reduceat(hashes, offsets[nonempty_rows]).view(np.int64)
                )
                yield batch.drop_columns("text").take(nonempty_rows).append_column(
                    "least", minhashes
                )

    sketches = examples.mapInArrow(
        compute_minhashes, "doc_id bigint, toxic int, least bigint"
    )
    first_per_bucket = sketches.groupBy("toxic", "least").agg(
        *exprs("min(doc_id) AS doc_id")
    )
    deduplicated_ids = save(
        first_per_bucket.groupBy("doc_id")
        .count()
        .filter(f"count = {_DEDUP_MIN_HASHES}"),
        "example-ids",
    )
    return examples.join(broadcast_if_small(deduplicated_ids), "doc_id", "semi")


def _select_discriminative_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Return terms with a high toxicity odds ratio that pass the G-test, ordered by descending G statistic."""
    total, num_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    if not 0 < num_toxic < total:
        return np.zeros(0, np.int64)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, 2 * 2**20):
            dictionary, rows, indices, _ = _count_distinct_terms(
                *_hash_terms(batch["text"])
            )
            doc_freqs = np.bincount(indices, minlength=len(dictionary))
            toxic_freqs = np.bincount(
                indices[np.asarray(batch["toxic"])[rows] == 1],
                minlength=len(dictionary),
            )
            yield pa.record_batch(
                {"term": dictionary, "holders": doc_freqs, "hits": toxic_freqs}
            ).filter(doc_freqs > 0)

    def log_likelihood(successes: str, trials: str) -> str:
        outcomes = f"({successes})", f"({trials} - ({successes}))"
        return " + ".join(
            f"IF({n} > 0, {n} * ln({n} / ({trials})), 0)" for n in outcomes
        )

    alt_log_likelihood = f"{log_likelihood('hits', 'holders')} + {log_likelihood(f'{num_toxic} - hits', f'{total} - holders')}"
    top_terms = (
        examples.mapInArrow(count_doc_freqs, "term bigint, holders bigint, hits bigint")
        .groupBy("term")
        .agg(*exprs("sum(holders) AS holders", "sum(hits) AS hits"))
        .selectExpr(
            "*",
            f"2 * ({alt_log_likelihood} - ({log_likelihood(str(num_toxic), str(total))})) AS evidence",
        )
        .filter(f"evidence >= {_EVIDENCE_PER_LOG_EXAMPLE * math.log(total)}")
        .filter(
            f"hits * ({total - num_toxic} - holders + hits) > {_MIN_ODDS_RATIO} * (holders - hits) * ({num_toxic} - hits)"
        )
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _inverse_document_frequencies(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF over all rows. The total row count is accumulated under id ``len(terms)``."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in rebatch_by_bytes(batches):
            doc_freqs[:-1] += np.bincount(
                _term_counts(batch["text"], terms)[0], minlength=len(doc_freqs)
            )[:-1]
            doc_freqs[-1] += len(batch)
        yield pa.record_batch({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})

    doc_freqs = np.zeros(len(terms) + 1)
    for term_id, total in (
        texts.mapInArrow(count_doc_freqs, "term bigint, holders bigint")
        .groupBy("term")
        .sum("holders")
        .collect()
    ):
        doc_freqs[term_id] = total
    return np.log((1 + doc_freqs[-1]) / (1 + doc_freqs)) + 1


def _calibrate(model: ToxicityModel, vectors: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes and return the slope and intercept."""
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in batches:
            (term_ids, offsets), (counts, _), votes = (
                from_list_array(batch["terms"]),
                from_list_array(batch["counts"]),
                [],
            )
            neighbours = local_model.nearest(term_ids, counts, offsets, more=1)
            for doc_id, (rows, similarities) in zip(
                batch["doc_id"].to_pylist(), neighbours, strict=True
            ):
                others = np.flatnonzero(local_model.example_ids[rows] != doc_id)[
                    : local_model.neighbours
                ]
                votes.append(
                    round(local_model.vote(rows[others], similarities[others]), 3)
                )
            yield pa.record_batch(
                {"vote": pa.array(votes, pa.float64()), "toxic": batch["toxic"]}
            )

    bins = (
        vectors.mapInArrow(compute_votes, "vote double, toxic int")
        .groupBy("vote")
        .agg(*exprs("count(*)", "sum(toxic)"))
    )
    # Two pseudo-observations at each end keep the curve finite and increasing when examples are few or separable.
    votes, trials, successes = np.array([(0, 2, 0.2), (1, 2, 1.8), *bins.collect()]).T
    design = np.stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(coefficients @ design)
        hessian = design * trials * probabilities * (1 - probabilities) @ design.T
        step = np.linalg.solve(hessian, design @ (successes - trials * probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
