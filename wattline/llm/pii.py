"""Detect and redact PII: emails, IP addresses, card and phone numbers, and secrets.

Well-formed values (strict matches) are always reported. For the rest, permissive patterns generate
overlapping candidate spans, boosted trees score them on format and context, and a calibrated
threshold per kind filters them. The detector is trained on a bounded sample and applied without a
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, posexplode, struct, xxhash64

from wattline.llm.pii_candidates import (
    KINDS,
    Span,
    extract_span_features,
    find_candidate_spans,
    find_strict_spans,
)
from wattline.llm.sampling import bounded_sample
from wattline.llm.span_trees import BoostedTrees, fit_trees
from wattline.llm.texts import annotate, transform_texts, text_bytes
from wattline.sources.folders import materialize

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_CANDIDATES_SCHEMA = (
    "candidates array<struct<"
    "kind: string, features: array<int>, is_true: boolean, is_false_alarm: boolean>>"
)
_THRESHOLDS = np.arange(30, 100) / 100
_SCORING_BATCH_SIZE = 2_000


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings. `max_candidates` caps the labelled candidates collected to the driver.

    Each kind's threshold is the lowest probability, starting at 0.3, that meets `min_precision`.
    Candidates that overlap a ground-truth span without matching it exactly do not count against
    precision: overlap resolution handles them, and a higher threshold would leave the whole value
    unredacted.
    """

    max_candidates: int = 20_000
    min_precision: float = 0.98
    n_trees: int = 60
    depth: int = 5


@dataclass(frozen=True)
class Detector:
    """Calibrated trees and per-kind thresholds. Kinds with no threshold use strict matches only."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return strict matches and accepted candidates, sorted by start and then KINDS order.

        Overlapping candidates are resolved by highest probability, then longest span, then
        `Span` sort order.
        """
        detected = find_strict_spans(text)
        accepted = (
            list(self._accepted(text, _iter_candidates(text, detected)))
            if self.thresholds
            else []
        )
        is_covered = bytearray(len(text) if accepted else 0)
        for span in sorted(
            accepted, key=lambda s: (-s.probability, s.start - s.end, s)
        ):
            if not any(is_covered[span.start : span.end]):
                is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
                detected.append(span)
        return sorted(
            detected, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
        )

    def _accepted(self, text: str, candidates: Iterator[Span]) -> Iterator[Span]:
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            features = np.array([extract_span_features(text, span) for span in batch])
            for span, probability in zip(
                batch, self.trees.probabilities(features), strict=True
            ):
                if probability >= self.thresholds.get(span.kind, np.inf):
                    yield span._replace(probability=float(probability))


def fit_detector(
    examples: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Train a detector on rows of `text` with all ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a ground-truth span. Examples flagged
    `is_held_out` are used for probability calibration and threshold selection; the rest train the
    trees. Hold out entire formats or sources where they are known. If the flag is missing or null,
    25% of examples are held out by hash. Null `spans` are treated as empty. If either split has no
    candidates, the detector reports strict matches only.
    """
    example_id = xxhash64("text").alias("example")
    holdout_flag = (
        col("is_held_out") if "is_held_out" in examples.columns else lit(None)
    )
    is_held_out = coalesce(holdout_flag, pmod(example_id, lit(4)) == 0).alias(
        "is_held_out"
    )
    input_col = struct(text_bytes().alias("text"), "spans")
    split_df = examples.select("text", "spans", is_held_out)
    labelled_df = annotate(split_df, _label_candidates, _CANDIDATES_SCHEMA, input_col)
    candidates_df = materialize(
        labelled_df.select(example_id, "is_held_out", posexplode("candidates")), "spans"
    )
    sample = (
        bounded_sample(candidates_df, struct("example", "pos"), settings.max_candidates)
        .select("col.*", "is_held_out")
        .toArrow()
    )
    kinds, labels, holdout_mask = (
        sample[name].to_numpy() for name in ("kind", "is_true", "is_held_out")
    )
    if holdout_mask.all() or not holdout_mask.any():
        return Detector(None, {})

    features = np.stack(sample["features"].to_numpy())
    trees = fit_trees(
        features[~holdout_mask], labels[~holdout_mask], settings.n_trees, settings.depth
    )
    trees = trees.calibrated(features[holdout_mask], labels[holdout_mask])
    thresholds = {}
    counts_toward_precision = labels | sample["is_false_alarm"].to_numpy()
    for kind in KINDS:
        eval_mask = holdout_mask & counts_toward_precision & (kinds == kind)
        is_selected = trees.probabilities(features[eval_mask]) >= _THRESHOLDS[:, None]
        precision = (is_selected & labels[eval_mask]).sum(axis=1) / is_selected.sum(
            axis=1
        ).clip(1)
        if len(valid_thresholds := _THRESHOLDS[precision >= settings.min_precision]):
            thresholds[kind] = float(valid_thresholds[0])
    return Detector(trees, thresholds)


def detect_pii(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `probability` of each PII match in the full text.

    Offsets are zero-based code point positions with an exclusive end. Strict matches have a null
    probability. Null or empty text yields no spans. Rows are processed independently, so null and
    duplicate ids have no effect, and empty input produces empty output.
    """
    return annotate(
        documents, lambda text: (detector.spans(text.decode()),), _SPANS_SCHEMA
    )


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. `<EMAIL>`, and update `n_chars`.

    Overlapping spans are merged into one placeholder, using the first span's kind. Null texts,
    texts with no detected PII and all other columns are unchanged.
    """

    def redact_text(data: bytes) -> str | None:
        text, parts, position = data.decode(), [], 0
        for span in detector.spans(text):
            if span.start >= position:
                parts += [text[position : span.start], f"<{span.kind.upper()}>"]
            position = max(position, span.end)
        return "".join([*parts, text[position:]]) if parts else None

    return transform_texts(documents, redact_text)


def _iter_candidates(text: str, strict_spans: list[Span]) -> Iterator[Span]:
    """Yield candidates that neither duplicate nor split a strict match. They may contain one."""
    strict_ranges = {(span.start, span.end) for span in strict_spans}
    in_strict_span = bytearray(len(text) + 1)
    for start, end in strict_ranges:
        in_strict_span[start + 1 : end] = b"\1" * (end - start - 1)
    for span in find_candidate_spans(text):
        if not (
            in_strict_span[span.start]
            or in_strict_span[span.end]
            or (span.start, span.end) in strict_ranges
        ):
            yield span


def _label_candidates(
    example: dict[str, Any],
) -> tuple[list[tuple[str, list[int], bool, bool]]]:
    text = example["text"].decode()
    true_spans = {
        Span(span["kind"], span["start"], span["end"])
        for span in example["spans"] or ()
    }
    is_pii = np.zeros(len(text), bool)
    for span in true_spans:
        is_pii[span.start : span.end] = True

    def label_span(span: Span) -> tuple[str, list[int], bool, bool]:
        is_false_alarm = not is_pii[span.start : span.end].any()
        return (
            span.kind,
            list(map(int, extract_span_features(text, span))),
            span in true_spans,
            is_false_alarm,
        )

    return (list(map(label_span, _iter_candidates(text, find_strict_spans(text)))),)
