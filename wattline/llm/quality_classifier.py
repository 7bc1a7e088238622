"""Score document quality with a factorization machine over word, structure and metadata features.

The model is trained on a bounded sample of labelled documents, and scoring needs no shuffle.
The model's size is fixed by its settings.
"""

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct, xxhash64

from wattline.llm.expressions import unique_column_name
from wattline.llm.factorization import (
    FactorizationMachine,
    SparseRow,
    fit_factorization_machine,
)
from wattline.llm.sampling import bounded_sample
from wattline.llm.texts import annotate, broadcast, text_bytes

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|",
    b"#*$%&<>{}[]=_~^@\\/",
    bytes(range(0xC0, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class ClassifierSettings:
    """Training settings. `max_examples` limits the labelled rows collected to the driver.

    Each row has at most `n_buckets` hashed features. `metadata` lists SQL expressions over the
    document columns, whose values are used as categorical features.
    """

    metadata: Sequence[str] = ()
    max_examples: int = 10_000
    n_buckets: int = 1 << 16
    rank: int = 8
    min_steps: int = 20_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine with each statistic's training mean and standard deviation."""

    settings: ClassifierSettings
    center: np.ndarray
    spread: np.ndarray
    machine: FactorizationMachine

    def score(self, document: dict[str, Any]) -> float:
        statistics, buckets, values = _extract_features(
            document, self.settings.n_buckets
        )
        return self.machine.probability(
            _build_sparse_row((statistics - self.center) / self.spread, buckets, values)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Fit a model on `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

    Null, invalid and unmatched labels are ignored. Conflicting labels for an id resolve to 0, and
    duplicate documents count once. With no labels or only one class, all documents get the same
    score: the smoothed positive rate, or 0.5 if there are no labels.
    """
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(valid_labels_df, col("doc_id"), settings.max_examples)
    )
    examples_df = documents.select(
        "doc_id", _input_struct(settings).alias("inputs")
    ).join(sampled_labels_df, "doc_id")
    features_df = annotate(
        examples_df.withColumn("lot", xxhash64("doc_id", "inputs")),
        lambda document: _extract_features(document, settings.n_buckets),
        "statistics array<double>, buckets array<int>, values array<float>",
        col("inputs"),
    )
    deduplicated_df = features_df.drop("doc_id", "inputs").dropDuplicates(["lot"])
    sample = deduplicated_df.orderBy("lot").limit(settings.max_examples).toArrow()

    statistics, buckets, values = (
        [row.values.to_numpy() for row in sample[name]]
        for name in ("statistics", "buckets", "values")
    )
    stats_matrix = np.array(
        statistics or [_structure_features(b"", np.zeros(0, np.int64), np.zeros(0))]
    )
    mean = stats_matrix.mean(axis=0)
    std = np.maximum(stats_matrix.std(axis=0), 0.01)
    rows = list(map(_build_sparse_row, (stats_matrix - mean) / std, buckets, values))
    n_features = len(mean) + settings.n_buckets
    fm_model = fit_factorization_machine(
        rows, sample["label"].to_numpy(), n_features, settings.rank, settings.min_steps
    )
    return QualityModel(settings, mean, std, fm_model)


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability, from 0 to 1, that the document is high quality.

    Null text is scored as empty text, and null metadata is a separate category. Rows are scored
    independently and ids are unused, so they may be null or duplicated. Empty input returns an
    empty DataFrame.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    return annotate(
        documents,
        lambda document: (broadcast_model.value.score(document),),
        f"`{output_col}` double",
        _input_struct(model.settings),
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the input schema."""
    score_col = unique_column_name(documents, "score")
    return (
        score_quality(documents, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _input_struct(settings: ClassifierSettings) -> Column:
    metadata = array(
        *(expr(expression).cast("string") for expression in settings.metadata)
    )
    return struct(
        text_bytes().alias("text"), metadata.cast("array<binary>").alias("metadata")
    )


def _extract_features(
    document: dict[str, Any], n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the structure statistics and the buckets and values of the hashed words and metadata.

    Word values are the square root of relative term frequency, which normalizes for text length.
    """
    words = document["text"].lower().split()
    word_hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    metadata_hashes = [
        zlib.crc32(repr(entry).encode()) for entry in enumerate(document["metadata"])
    ]
    n_metadata_buckets = max(n_buckets // 16, 1)
    metadata_buckets = np.array(
        sorted({h % n_metadata_buckets for h in metadata_hashes}), np.int64
    )
    word_buckets, counts = np.unique(
        word_hashes % (n_buckets - n_metadata_buckets), return_counts=True
    )
    return (
        _structure_features(document["text"], word_hashes, counts),
        np.concatenate(
            [metadata_buckets, n_metadata_buckets + word_buckets], dtype=np.int32
        ),
        np.concatenate(
            [np.ones(len(metadata_buckets)), np.sqrt(counts / len(words))],
            dtype=np.float32,
        ),
    )


def _structure_features(
    text: bytes, word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    n_lines = max(len(lines), 1)
    bigram_hashes = np.sort(word_hashes[:-1] * 31 + word_hashes[1:])
    sizes = (len(word_hashes), len(lines), n_bytes / n_words, n_words / n_lines)
    ratios = (
        len(word_counts) / n_words,
        word_counts.max(initial=0) / n_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    )
    class_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return np.concatenate([list(map(math.log1p, sizes)), ratios, np.sqrt(class_ratios)])


def _build_sparse_row(
    deviations: np.ndarray, buckets: np.ndarray, values: np.ndarray
) -> SparseRow:
    """Build a sparse row of the clipped z-scores followed by the hashed features."""
    dense = deviations.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    return (
        np.concatenate([np.arange(len(dense)), len(dense) + buckets]),
        np.concatenate([dense, values], dtype=np.float32),
    )
