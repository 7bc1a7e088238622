"""Rule-based document quality filtering, with hosts blocked by their failure rate.

Each host's failure rate is shrunk towards the mean using a beta prior fitted across all hosts.
This keeps one bad page from blocking a small site, while large hosts stay near their observed rate.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    size,
    var_samp,
    when,
)

from wattline.llm.expressions import document_key, unique_column_name
from wattline.llm.salting import explode_salts, salt, salt_bitmask
from wattline.llm.texts import annotate, iter_words
from wattline.sources.folders import materialize

REPEAT_WINDOW = 8

# Characters that are rare in prose and common in markup and spam.
_SYMBOLS = b"#*$%&|<>"
# Bytes skipped when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_WINDOW_HASH_WEIGHTS = np.random.PCG64(0).random_raw(REPEAT_WINDOW)

# Bounds on the prior's strength (its effective sample size, in documents).
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The first two thresholds reject a document. The next three only count against its host."""

    min_words: int = 20
    max_repeated_words_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_percent: int = 30
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, as pseudo-counts of failures and passes."""

    failures: float
    passes: float


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host`, the counts from `measure` and the quality results for every row.

    `failed_rules` lists the rules the text fails, and `base_failed` flags text that is too short
    or too repetitive. `host_failure_rate` is the smoothed fraction of the host's rows that fail
    any rule, and `host_blocked` flags a rate above the threshold. A row is `kept` if neither flag
    is set.

    Null text has no words, so it is too short. A null host is treated as unknown: it has no rate
    and is never blocked. Duplicate rows are all returned and counted. Ids may be null or
    duplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", col(host_col).alias("host"), "text")
    text_stats = annotate(
        texts, measure, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    evaluated = materialize(text_stats.drop("text"), "text-counts").select(
        "*", *_evaluate_rules(rules), salt("doc_id", "word_chars")
    )
    host_counts = (
        evaluated.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
            salt_bitmask(),
        )
    )
    hosts = materialize(host_counts, "hosts")
    prior = fit_prior(hosts)
    rate = (col("n_failed") + prior.failures) / (
        col("n") + prior.failures + prior.passes
    )
    host_rates = explode_salts(
        hosts.select("host", "salts", rate.alias("host_failure_rate"))
    )

    is_blocked = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return evaluated.join(host_rates, ["host", "salt"], "left").select(
        "doc_id",
        "host",
        *_COUNT_COLUMNS,
        "failed_rules",
        "base_failed",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~col("base_failed") & ~is_blocked).alias("kept"),
    )


def drop_rejected(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_documents` keeps, preserving all columns and duplicates.

    The join key combines id, text hash and host. This avoids skew from large hosts and lets rows
    that share only an id be filtered independently.
    """
    key = unique_column_name(documents, "document")
    keyed = documents.withColumn(key, document_key().withField("host", col(host_col)))
    texts = keyed.select(col(key).alias("doc_id"), col(host_col).alias("host"), "text")
    rejected = (
        evaluate_documents(texts, "host", rules).filter(~col("kept")).select("doc_id")
    )
    return keyed.join(
        materialize(rejected.distinct(), "rejected").toDF(key), key, "anti"
    ).drop(key)


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit the prior to the hosts' `n` and `n_failed` by the method of moments.

    Prior strength is estimated from overdispersion: the variance in rates beyond sampling noise.
    Hosts are weighted equally, so a very large one cannot dominate the prior. If dispersion cannot
    be estimated, as with a single host or one page per host, the minimum strength is used.
    """
    rate = col("n_failed") / col("n")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    strength = _MIN_STRENGTH
    if variance is not None and 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def measure(text: bytes) -> tuple[int, ...]:
    """Compute the counts used by the quality rules. Words are split on ASCII whitespace.

    Returns `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the
    non-blank lines that duplicate an earlier line; `n_repeat_words`, the words covered by any
    8-gram that occurs more than once; and `n_lines`, the non-blank lines.
    """
    word_ids = np.fromiter(map({}.setdefault, iter_words(text), count()), np.uint32)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_ids),
        len(text.translate(None, _IGNORED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(lines),
    )


def _count_repeated_words(
    word_ids: np.ndarray, weights: np.ndarray = _WINDOW_HASH_WEIGHTS
) -> int:
    """Count the words in repeated windows, sorting by hash to make equal windows adjacent.

    Matches are verified word by word. A hash collision triggers a retry with new weights.
    """
    if len(word_ids) <= REPEAT_WINDOW:
        return 0
    hashes = np.correlate(word_ids, weights)
    order = hashes.argsort().astype(np.int32)
    hashes.sort()
    is_same_hash = hashes[1:] == hashes[:-1]
    if not is_same_hash.any():
        return 0
    starts = order[1:][is_same_hash]
    prev_starts = order[:-1][is_same_hash]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        if (word_ids[offset:][starts] != word_ids[offset:][prev_starts]).any():
            return _count_repeated_words(
                word_ids, np.random.PCG64(weights).random_raw(REPEAT_WINDOW)
            )
        is_repeated[offset:][starts] = is_repeated[offset:][prev_starts] = True
    return int(is_repeated.sum())


def _evaluate_rules(rules: QualityRules) -> tuple[Column, Column]:
    def exceeds(count_col: str, max_percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > max_percent * col(total_col)

    n_words = col("n_words")
    min_length, max_length = rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": exceeds(
            "n_repeat_words", rules.max_repeated_words_percent, "n_words"
        ),
        "symbols": exceeds("n_symbols", rules.max_symbols_per_100_words, "n_words"),
        "duplicate_lines": exceeds(
            "n_dup_lines", rules.max_duplicate_lines_percent, "n_lines"
        ),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    names = array_compact(
        array(*(when(failed, name) for name, failed in violations.items()))
    )
    base_failed = violations["too_short"] | violations["repeated_words"]
    return names.alias("failed_rules"), base_failed.alias("base_failed")
