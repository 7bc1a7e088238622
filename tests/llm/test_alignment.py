"""Test links, groups and corpus counts against a byte-level alignment of the libraries' tokens."""

import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    collect_row_counts,
    sha256,
    stored,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.llm import alignment, incidence, queries, ragged, token_links
from wattline.llm.piece_model import DEFAULT_MODEL, load_model

COLUMNS = (
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
    "n_group_links",
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a ▁ sign that reads as a space",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "  two spaces,\ttabs and 12345 \U0001f9ffก",
    "=" * 300 + "a" * 301,
    *(generate_text(seed % 7, 40) for seed in range(10)),
]


@pytest.fixture(scope="module")
def tokenizers(bpe_model) -> alignment.Tokenizers:
    return alignment.Tokenizers(bpe_model, load_model())


class ReferenceAlignment:
    """Reference alignment of one text, built by mapping each byte to its token in both encodings."""

    def __init__(self, text: str | None, bpe_library, sp_processor):
        encoded = bpe_library.encode(f" {text}", add_special_tokens=False)
        self.a_ids = encoded.ids
        self.b_ids = sp_processor.encode(text or "")
        piece_bytes = [self._bytes(sp_processor, token_id) for token_id in self.b_ids]
        if b"".join(piece_bytes) != f" {text}".encode():
            self.a_ids, self.b_ids, piece_bytes = [], [], []
        a_index_by_byte = [i for i, token in enumerate(encoded.tokens) for _ in token]
        b_index_by_byte = [j for j, token in enumerate(piece_bytes) for _ in token]
        self.overlaps = Counter(zip(a_index_by_byte, b_index_by_byte))
        self.groups = []
        for i, j in self.overlaps:
            if not self.groups or (
                i not in self.groups[-1][0] and j not in self.groups[-1][1]
            ):
                self.groups.append(({}, {}))
            self.groups[-1][0][i], self.groups[-1][1][j] = self.a_ids[i], self.b_ids[j]
        self.group_links = Counter(
            link for group in self.groups for link in product(*group)
        )

    @staticmethod
    def _bytes(sp_processor, token_id: int) -> bytes:
        piece = sp_processor.id_to_piece(token_id)
        if sp_processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def links(self, by_group: bool) -> list[tuple]:
        weights = self.group_links if by_group else self.overlaps
        return [
            (i, j, self.a_ids[i], self.b_ids[j], weight)
            for (i, j), weight in weights.items()
        ]

    def notation(self) -> str:
        sides = (
            (",".join(map(str, side.values())) for side in group)
            for group in self.groups
        )
        return ";".join(map("|".join, sides))


@pytest.fixture
def short_stretches(monkeypatch):
    monkeypatch.setattr(token_links, "_STRETCH_TOKENS", 3)


@pytest.fixture
def plain(bpe_library):
    bpe_library.encode_special_tokens = True
    sp_processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return lambda text: ReferenceAlignment(text, bpe_library, sp_processor)


def reference_scores(
    references: list[ReferenceAlignment], by_group: bool = False
) -> list[tuple]:
    pairs_by_doc = [[link[2:4] for link in ref.links(by_group)] for ref in references]
    counts = Counter(pair for doc_pairs in pairs_by_doc for pair in doc_pairs)
    max_counts = defaultdict(int)
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    return [
        (
            *map(len, (ref.a_ids, ref.b_ids, ref.groups, doc_pairs)),
            sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            ref.notation(),
            len(ref.group_links),
        )
        for ref, doc_pairs in zip(references, pairs_by_doc)
    ]


def test_query_matches_reference_alignment(sample, plain):
    docs = stored(sample.path, "documents").to_pydict()
    scores = reference_scores(list(map(plain, docs["text"])))
    expected = [
        (doc_id, *metrics, groups and sha256(groups), n_group_links)
        for doc_id, (*metrics, groups, n_group_links) in zip(docs["doc_id"], scores)
    ]
    actual = sample.result(queries.token_alignments).to_pylist()
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


@pytest.mark.parametrize("by_group", [False, True])
def test_link_tokens_and_weights_match_reference(
    spark, tokenizers, plain, short_stretches, by_group
):
    tokens_df = alignment.tokenize(
        documents(spark, enumerate(TEXTS)), tokenizers
    ).coalesce(1)
    expected = [
        (i, *link)
        for i, text in enumerate(TEXTS)
        for link in plain(text).links(by_group)
    ]
    assert collect_row_counts(
        alignment.link_tokens(tokens_df, tokenizers, by_group)
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("by_group", "limit"), [(False, 9999), (False, 40), (False, 0), (True, 9)]
)
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, tokenizers, plain, short_stretches, by_group, limit
):
    rows = [(None if i % 2 else 7, text) for i, text in enumerate(TEXTS)]
    input_df = add_passthrough_columns(
        documents(spark, rows), "row", "more", "pair", "unseen_pairs", "n_best"
    )
    tokens_df = alignment.tokenize(input_df.coalesce(2), tokenizers)
    counts_df = alignment.count_pairs(tokens_df, tokenizers, by_group)
    result_df = alignment.score_alignments(
        tokens_df, counts_df, tokenizers, by_group, limit
    )
    assert any("Join" in name for name in get_plan_operators(result_df)) == (
        limit < 100
    )
    expected = reference_scores(list(map(plain, TEXTS)), by_group)
    actual = collect_row_counts(result_df, "doc_id", "text", *COLUMNS)
    assert actual == Counter(row + scores for row, scores in zip(rows, expected))
    passthrough_df = result_df.drop("a_ids", "b_ids", *COLUMNS)
    assert_columns_preserved(
        passthrough_df, input_df.drop("n_best"), "row", "more", "pair", "unseen_pairs"
    )


def test_tied_pairs_are_all_marked_best(spark, tokenizers, plain):
    counts = alignment.count_pairs(
        alignment.tokenize(documents(spark, [(1, "привет")]), tokenizers), tokenizers
    ).collect()
    assert len(counts) > len(plain("привет").b_ids) and all(
        row.is_best for row in counts
    )


def test_text_longer_than_block_is_aligned_without_truncation(spark, tokenizers, plain):
    texts = [generate_text(0, 150_000), "short"]
    result_df = alignment.align_corpus(documents(spark, enumerate(texts)), tokenizers)
    assert collect_row_counts(result_df, *COLUMNS) == Counter(
        reference_scores(list(map(plain, texts)))
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens_has_zero_scores(spark, tokenizers, texts):
    result_df = alignment.align_corpus(documents(spark, enumerate(texts)), tokenizers)
    assert result_df.select(*COLUMNS).collect() == [(0, 0, 0, 0, 0, 0, "", 0)] * len(
        texts
    )


@pytest.mark.parametrize("seed", range(5))
def test_sparse_product_matches_dense_product(seed, monkeypatch):
    def to_sparse(dense: np.ndarray) -> incidence.IncidenceMatrix:
        offsets = ragged.sizes_to_offsets(dense.sum(axis=1))
        return incidence.IncidenceMatrix(offsets, dense.nonzero()[1], dense.shape[1])

    monkeypatch.setattr(incidence, "_TERMS_AT_ONCE", 16)
    rng = np.random.default_rng(seed)
    left, right = ((rng.random((n, 15)) < seed / 8).astype(int) for n in (20, 9))
    actual = np.zeros((20, 9), int)
    for rows, columns, values in to_sparse(left).times(to_sparse(right).transposed()):
        actual[rows, columns] = values
    np.testing.assert_array_equal(actual, left @ right.T)
