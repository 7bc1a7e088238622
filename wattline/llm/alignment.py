"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Alignment is needed to transfer labels, logits or embeddings between vocabularies. Two tokens are
linked if their byte ranges overlap. Token boundaries shared by both encodings split a text into
groups; with `by_group`, every A token is instead linked to every B token in the same group.

Links are aggregated locally, so only one count per task and id pair is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from wattline.llm import bpe, pieces, ragged
from wattline.llm.bpe_model import BpeModel
from wattline.llm.expressions import unique_column_name, valid_text
from wattline.llm.piece_model import PieceModel
from wattline.llm.texts import annotate_batches, broadcast
from wattline.llm.token_links import (
    SIZE_COLUMNS,
    Alignment,
    Encoding,
    alignments,
    build_group_id_labels,
)
from wattline.sources.folders import materialize

# At 17 bytes per pair, this caps the broadcast at 34 MB.
MAX_BROADCAST_PAIRS = 2_000_000

_CHUNK_BYTES = 3 << 19
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Tokenizers:
    """The two tokenizers to align."""

    a: BpeModel
    b: PieceModel

    def token_lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of each token in A and in B, indexed by id."""
        b_lengths = np.array(list(map(len, self.b.surfaces)), np.int32)
        return pc.binary_length(self.a.labels).to_numpy(), b_lengths


def align_corpus(
    documents: DataFrame, tokenizers: Tokenizers, by_group: bool = False
) -> DataFrame:
    """Return `doc_id`, token ids and the `score_alignments` columns, using corpus-wide pair counts.

    Texts are encoded once. Every row contributes to the counts, including duplicates, and null or
    duplicate document ids have no effect. Empty input returns no rows.
    """
    tokens = tokenize(documents.select("doc_id", "text"), tokenizers).drop("text")
    tokens = materialize(tokens, "token-ids")
    return score_alignments(
        tokens, count_pairs(tokens, tokenizers, by_group), tokenizers, by_group
    )


def tokenize(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Add `a_ids` and `b_ids`, two encodings of the same bytes of each full text.

    If B prepends a space, the input to A gets one too. Special token strings are treated as plain
    text. Both lists are empty if the text is null, is empty, or fails to round-trip through either
    tokenizer, such as a text containing U+2581, which B treats as a space.

    The lists are packed as little-endian bytes: two per id, or four for a large vocabulary.
    """
    tokenizers_bc = broadcast(documents.sparkSession, tokenizers)

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        a = tokenizers_bc.value.a
        b = tokenizers_bc.value.b
        b_encoder = pieces.Encoder(b)
        labels = (a.labels, pa.array(b.surfaces, pa.binary()))
        for batch in batches:
            for texts in ragged.split_batch(
                batch, pc.binary_length(batch), _CHUNK_BYTES
            ):
                prefix = " " * b.adds_leading_space
                prefixed = pc.binary_replace_slice(
                    texts.cast(pa.binary()), 0, 0, prefix
                )
                encodings = bpe.encode_batch(
                    prefixed, a, match_added=False
                ), b_encoder.encode(texts)
                is_valid = pc.not_equal(texts, "")
                for vocab_labels, ids in zip(labels, encodings, strict=True):
                    decoded = ragged.decode_ids(
                        vocab_labels, *ragged.flatten_lists(ids)
                    )
                    is_valid = pc.and_(is_valid, pc.equal(decoded, prefixed))
                valid_ids = [
                    pc.if_else(is_valid, ids, pa.scalar([], ids.type))
                    for ids in encodings
                ]
                packed = list(map(ragged.packed, valid_ids, map(len, labels)))
                yield pa.StructArray.from_arrays(packed, ["a_ids", "b_ids"])

    return annotate_batches(
        documents, tokenize_batches, "a_ids binary, b_ids binary", valid_text()
    )


def link_tokens(
    tokens: DataFrame, tokenizers: Tokenizers, by_group: bool = False
) -> DataFrame:
    """Return one row per link in `tokenize` output, with both tokens' 0-based positions and ids.

    `weight` is the number of overlapping bytes, or 1 with `by_group`.
    """
    lengths = tokenizers.token_lengths()
    link_columns = ["a_position", "b_position", "a_id", "b_id", "weight"]

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunks in _align_batches(
            map(pa.RecordBatch.to_struct_array, batches), lengths
        ):
            for alignment in chunks:
                yield from build_link_batches(rows.field("doc_id"), alignment)

    def build_link_batches(
        doc_ids: pa.Array, alignment: Alignment
    ) -> Iterator[pa.RecordBatch]:
        a, b = alignment.a, alignment.b
        for i, j, weight in alignment.links(by_group):
            text_idx = a.text_starts.searchsorted(i, "right") - 1
            values = (
                i - a.text_starts[text_idx],
                j - b.text_starts[text_idx],
                a.ids[i],
                b.ids[j],
                weight,
            )
            columns = doc_ids.take(text_idx), *np.array(values, np.int32)
            yield pa.record_batch(list(columns), ["doc_id", *link_columns])

    schema = tokens.select(
        "doc_id", *(lit(0).alias(name) for name in link_columns)
    ).schema.toNullable()
    return tokens.select("doc_id", "a_ids", "b_ids").mapInArrow(generate_links, schema)


def count_pairs(
    tokens: DataFrame, tokenizers: Tokenizers, by_group: bool = False
) -> DataFrame:
    """Count the links (`n_links`) for each linked `a_id` and `b_id` pair in `tokenize` output.

    `is_best` flags the most frequent A ids for each B id, including ties, which gives a mapping
    between the vocabularies. Group sizes are bounded by vocabulary size, regardless of token skew.
    """
    lengths = tokenizers.token_lengths()

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunks in _align_batches(
            map(pa.RecordBatch.to_struct_array, batches), lengths
        ):
            for alignment in chunks:
                for _, pairs in _iter_linked_pairs(alignment, by_group):
                    yield pa.record_batch(
                        pc.value_counts(pairs).flatten(), ["pair", "n"]
                    )

    partial_counts = tokens.select("a_ids", "b_ids").mapInArrow(
        count_batch_pairs, "pair bigint, n bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_links"))
    max_links = F.max("n_links").over(Window.partitionBy("b_id"))
    return counts.select(
        shiftright("pair", 32).cast("int").alias("a_id"),
        (col("pair") % (1 << 32)).cast("int").alias("b_id"),
        "n_links",
    ).withColumn("is_best", col("n_links") == max_links)


def score_alignments(
    tokens: DataFrame,
    counts: DataFrame,
    tokenizers: Tokenizers,
    by_group: bool = False,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add alignment groups and link frequency scores, based on `count_pairs`, to `tokenize` output.

    `groups` lists the ids in the format `a1,a2|b1;a3|b2,b3`. `n_a`, `n_b`, `n_groups`, `n_links` and
    `n_group_links` are per-row counts. `n_best` counts the links whose pair `is_best`, and
    `count_sum` sums the pair counts over all links; pairs missing from `counts` contribute 0. Rows
    without tokens get zeros and no groups.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast. The remaining pairs are
    scored with a join, so the limit does not affect results and the join has no hot keys.
    """
    counts = materialize(
        counts.select(_pair_key().alias("pair"), "n_links", "is_best"), "pair-counts"
    )
    frequent, rare = _split_by_frequency(counts, max_broadcast_pairs)
    counts_bc = broadcast(tokens.sparkSession, _PairCounts.of(frequent.toArrow()))
    lengths = tokenizers.token_lengths()
    metric_cols = (*SIZE_COLUMNS, *_SCORE_COLUMNS)
    unmatched_col = unique_column_name(tokens, "unseen_pairs")

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        id_labels = build_group_id_labels(max(map(len, lengths)))
        for rows, chunks in _align_batches(batches, lengths):
            totals = np.zeros((len(metric_cols) + 2, len(rows)), np.int64)
            groups_buffer = bytearray()
            unmatched_buffer = bytearray()
            for alignment in chunks:
                scores, pairs = counts_bc.value.score(alignment, by_group)
                offsets, group_bytes = ragged.flatten_bytes(
                    alignment.notation(id_labels)
                )
                totals += np.vstack([alignment.sizes(), scores, np.diff(offsets)])
                groups_buffer += group_bytes
                unmatched_buffer += pairs.data
            *metrics, n_unmatched, n_bytes = totals
            groups = ragged.unflatten_bytes(
                groups_buffer, ragged.sizes_to_offsets(n_bytes)
            ).view(pa.string())
            unmatched_arrays = ragged.sizes_to_offsets(n_unmatched), np.frombuffer(
                unmatched_buffer, np.int64
            )
            columns = [*metrics, groups, pa.ListArray.from_arrays(*unmatched_arrays)]
            yield pa.StructArray.from_arrays(
                columns, [*metric_cols, "groups", unmatched_col]
            )

    fields = [
        *(f"{name} bigint" for name in metric_cols),
        "groups string",
        f"{unmatched_col} array<bigint>",
    ]
    scored = annotate_batches(
        tokens, score_batches, ", ".join(fields), struct("a_ids", "b_ids")
    )
    return (
        scored if rare is None else _add_rare_pair_scores(scored, unmatched_col, rare)
    ).drop(unmatched_col)


@dataclass(frozen=True)
class _PairCounts:
    """Sorted lookup table of pair counts, ending in a zero-count sentinel for missing pairs."""

    pairs: np.ndarray
    n_links: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "_PairCounts":
        pairs, n_links, is_best = (
            column.to_numpy() for column in counts.sort_by("pair").columns
        )
        return cls(
            np.append(pairs, -1), np.append(n_links, 0), np.append(is_best, False)
        )

    def score(
        self, alignment: Alignment, by_group: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's `_SCORE_COLUMNS` and unmatched link count, plus the unmatched pairs."""
        text_bounds = alignment.a.text_bounds
        totals = np.zeros((len(_SCORE_COLUMNS) + 1, len(text_bounds) - 1), np.int64)
        unmatched_pairs = [np.zeros(0, np.int64)]
        for a_indices, pairs in _iter_linked_pairs(alignment, by_group):
            pair_indices = self._places(pairs)
            is_unmatched = pair_indices < 0
            unmatched_pairs.append(pairs[is_unmatched])
            link_bounds = a_indices.searchsorted(text_bounds)
            totals[0] += np.diff(link_bounds)
            link_metrics = (
                self.is_best[pair_indices],
                self.n_links[pair_indices],
                is_unmatched,
            )
            for total, values in zip(totals[1:], link_metrics, strict=True):
                total += np.diff(np.append(0, values.cumsum())[link_bounds])
        return totals, np.concatenate(unmatched_pairs)

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        dict_encoded = pa.array(pairs).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy()
        indices = self.pairs[:-1].searchsorted(distinct).astype(np.int32)
        return np.where(self.pairs[indices] == distinct, indices, -1)[
            dict_encoded.indices.to_numpy()
        ]


def _pair_key() -> Column:
    """Pack both ids into one 64-bit key, using the same layout as `_iter_linked_pairs`."""
    return shiftleft(col("a_id").cast("long"), 32) + col("b_id")


def _iter_linked_pairs(
    alignment: Alignment, by_group: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the A token indices and packed id pairs for each block of links."""
    for i, j, _ in alignment.links(by_group):
        yield i, alignment.a.ids[i].astype(np.int64) << 32 | alignment.b.ids[j]


def _align_batches(
    batches: Iterator[pa.StructArray], lengths: tuple[np.ndarray, np.ndarray]
) -> Iterator[tuple[pa.StructArray, Iterator[Alignment]]]:
    for batch in batches:
        for rows in ragged.split_batch(
            batch, pc.binary_length(batch.field("a_ids")), _CHUNK_BYTES
        ):
            packed_ids = rows.field("a_ids"), rows.field("b_ids")
            yield rows, alignments(*map(Encoding.of, packed_ids, lengths))


def _split_by_frequency(
    counts: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return up to `limit` of the most frequent pairs, and the remainder (None if all fit)."""
    magnitude = floor(log2("n_links")).alias("magnitude")
    histogram = sorted(counts.groupBy(magnitude).count().collect(), reverse=True)
    for bucket, running_total in zip(
        histogram, accumulate(size for _, size in histogram)
    ):
        if running_total > limit:
            return counts.filter(magnitude > bucket.magnitude), counts.filter(
                magnitude <= bucket.magnitude
            )
    return counts, None


def _add_rare_pair_scores(
    scored: DataFrame, unmatched_col: str, rare_counts: DataFrame
) -> DataFrame:
    row_id_col = unique_column_name(scored, "row")
    scores_col = unique_column_name(scored, "more")
    scored = materialize(
        scored.withColumn(row_id_col, monotonically_increasing_id()), "alignments"
    )
    aggregations = {"n_best": count_if("is_best"), "count_sum": F.sum("n_links")}
    rare_scores = (
        scored.select(row_id_col, explode(unmatched_col).alias("pair"))
        .join(rare_counts, "pair")
        .groupBy(row_id_col)
        .agg(
            struct(*(expr.alias(name) for name, expr in aggregations.items())).alias(
                scores_col
            )
        )
    )
    totals = {
        name: col(name) + coalesce(col(scores_col)[name], lit(0))
        for name in aggregations
    }
    return (
        scored.join(rare_scores, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, scores_col)
    )
