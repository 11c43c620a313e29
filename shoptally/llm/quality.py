"""Quality rules: reject documents whose statistics are robust multivariate outliers in their language and source.

Uses only built-in Spark SQL. The texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptally.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from shoptally.llm.runtime import save
from shoptally.operators.relational import lookup
from shoptally.session import configure

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Maps each statistic, transformed to be approximately normal, to its minimum standard deviation. These floors keep
# documents with, say, a few symbols from being rejected in a source where almost none have any. The repetition
# ratios are smoothed for short texts, where a single repeated line would make them extreme.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / (n_words + 50)))": 0.12,
    "asin(sqrt(n_dup_lines / (n_lines + 5)))": 0.12,
}

# A document is scored against the first of these cohorts that is large enough.
_COHORTS = ("to_json(array(lang, source))", "to_json(array(lang))")


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.75,
    level: float = 0.9999,
    min_cohort: int = 50,
) -> DataFrame:
    """Return ``text_statistics`` with the robust Mahalanobis ``distance`` and a ``kept`` flag for each input row.

    A document is kept if it passes the base rules and its squared distance is within the chi-square quantile at
    ``level``. Estimates are fitted on the ``support`` fraction of the documents that pass the base rules, with feature
    vectors deduplicated so that duplicates cannot dominate a fit. A source with fewer than ``min_cohort`` vectors falls
    back to its language cohort; if that is also too small, the distance is null and only the base rules apply.
    A null ``lang`` or ``source`` is treated as a distinct value, and ``doc_id`` is passed through unchanged.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    vector_expr = f"IF(base_failed, NULL, array({', '.join(STATISTICS)})) AS vector"
    stats = text_statistics(documents)
    scored = save(stats, "text-statistics").selectExpr(
        "*", vector_expr, "double(NULL) AS distance"
    )
    vectors = save(
        scored.filter("NOT base_failed").select("lang", "source", "vector").distinct(),
        "quality-vectors",
    )
    points = vectors.selectExpr(
        f"explode(array({', '.join(_COHORTS)})) AS cohort", "vector"
    )
    fits = fit_robust_covariance(points, list(STATISTICS.values()), support, min_cohort)
    for cohort_expr in _COHORTS:
        distance_expr = f"coalesce(distance, sqrt(abs({squared_distance(len(STATISTICS))}))) AS distance"
        joined = lookup(
            scored.selectExpr("*", f"{cohort_expr} AS cohort"), fits, ["cohort"], "left"
        )
        scored = joined.selectExpr(*stats.columns, "vector", distance_expr)
    max_distance = chi_square_quantile(level, len(STATISTICS)) ** 0.5
    kept_expr = (
        f"NOT base_failed AND coalesce(distance <= {max_distance}D, true) AS kept"
    )
    return scored.selectExpr(*stats.columns, "distance", kept_expr)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Compute counts over each full text, splitting words on ASCII whitespace. All counts are 0 for an empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by any word trigram that occurs more than once. ``base_failed`` flags texts that are too short or too repetitive.
    """
    configure(documents.sparkSession)
    keys = ["doc_id", "lang", "source"]
    # Each array is aliased in one projection and referenced twice in the next, so Spark computes it once per row.
    tokenized = documents.selectExpr(
        *keys, "coalesce(string(text), '') AS text"
    ).selectExpr(
        *keys,
        r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '') AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
    )
    with_trigrams = tokenized.selectExpr(
        *keys,
        "bigint(size(words)) AS n_words",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "array_join(words, '') AS characters",
        """sort_array(transform(
            slice(words, 3, size(words)),
            (third, place) -> named_struct('hash', xxhash64(words[place], words[place + 1], third), 'place', place)
        )) AS windows""",
    )
    with_repeats = with_trigrams.selectExpr(
        *keys,
        "n_words",
        "bigint(length(characters)) AS word_chars",
        "bigint(regexp_count(characters, '[#*$%&|<>]')) AS n_symbols",
        r"bigint(regexp_count(characters, r'\p{Lu}')) AS n_capitals",
        r"bigint(regexp_count(characters, r'[^\p{L}\p{M}]')) AS n_non_letters",
        "n_lines",
        "n_dup_lines",
        """sort_array(filter(
            windows, (this, rank) -> this.hash = get(windows, rank - 1).hash OR this.hash = get(windows, rank + 1).hash
        ).place) AS repeats""",
    )
    newly_covered = (
        "transform(repeats, (place, rank) -> least(3, place - get(repeats, rank - 1)))"
    )
    stats = with_repeats.selectExpr(
        "*", f"aggregate({newly_covered}, 0L, (sum, n) -> sum + n) AS n_repeat_words"
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed"
    return stats.drop("repeats").selectExpr("*", failed_expr)
