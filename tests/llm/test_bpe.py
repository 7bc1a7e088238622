"""Test that the BPE automaton matches the `tokenizers` library and rejects other tokenizations."""

import json
import random
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    sha256,
    stored,
    table,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.errors import InvalidInputError, MissingInputError
from wattline.llm import bpe, queries, ragged
from wattline.llm.bpe_model import load_bpe
from wattline.llm.merge_automaton import START_STATE, compile_merges

END_OF_TEXT = "<|endoftext|>"


def encode_with_library(tokenizer, texts: list[str | None]) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_with_model(
    model, texts: list[str], match_added: bool = True
) -> list[list[int]]:
    return bpe.encode_batch(pa.array(texts), model, match_added).to_pylist()


def reference_bpe_encode(
    word: bytes, vocab: list[bytes], merges: list[tuple]
) -> list[int]:
    tokens = [vocab.index(bytes([byte])) for byte in word]
    for left, right in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [vocab.index(vocab[left] + vocab[right])]
    return tokens


def test_query_matches_library_without_shuffle(spark, sample, bpe_library):
    result = queries.bpe_round_trip(spark, sample.path)
    assert "Exchange" not in get_plan_operators(result)
    docs = stored(sample.path, "documents").to_pydict()
    result = collect_by_id(result)
    assert len(result) == len(docs["doc_id"])
    for doc_id, ids in zip(
        docs["doc_id"], encode_with_library(bpe_library, docs["text"])
    ):
        joined_ids = ",".join(map(str, ids))
        text = bpe_library.decode(ids, skip_special_tokens=False)
        assert tuple(result[doc_id].values()) == (
            doc_id,
            len(ids),
            sha256(joined_ids),
            sha256(text),
        )


@pytest.mark.parametrize("seed", range(30))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b", b"c"]
    merges = []
    while len(vocab) < 12:
        left, right = rng.choices(range(len(vocab)), range(len(vocab), 0, -1), k=2)
        if vocab[left] + vocab[right] not in vocab:
            vocab.append(vocab[left] + vocab[right])
            merges.append((left, right))
    automaton = compile_merges(vocab, merges)
    sequences = np.array(list(product(range(len(vocab)), repeat=3)))
    words = pa.array([b"".join(vocab[token] for token in seq) for seq in sequences])
    expected = [reference_bpe_encode(word, vocab, merges) for word in words.to_pylist()]

    states = np.insert(automaton.target[sequences[:, :-1]], 0, START_STATE, axis=1)
    is_accepted = automaton.has_arc(states, sequences).all(axis=1)
    assert is_accepted.tolist() == [
        seq == ids for seq, ids in zip(sequences.tolist(), expected)
    ]
    assert automaton.paths(words).to_pylist() == expected
    batch_results = [
        automaton.paths(words[i : i + 12]) for i in range(0, len(words), 12)
    ]
    assert pa.concat_arrays(batch_results).to_pylist() == expected


@pytest.mark.parametrize("match_added", [True, False])
def test_random_text_encoding_matches_library(
    bpe_model, bpe_library, monkeypatch, match_added
):
    monkeypatch.setattr(ragged, "_STRETCH_BYTES", 5000)
    fragments = [*"'''  \n\t\r\x0b\x1c\x85\xa0 　stmdrevlS1٣²!<|>é中\U0001f600\0"]
    fragments += [
        "'re",
        "'ll",
        " the",
        "aaaa",
        "====",
        END_OF_TEXT,
        END_OF_TEXT[:6],
        END_OF_TEXT[6:],
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    bpe_library.encode_special_tokens = not match_added
    assert encode_with_model(bpe_model, texts, match_added) == encode_with_library(
        bpe_library, texts
    )


def test_unicode_character_classes_match_library(bpe_model, bpe_library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33500),
        *range(0xE0000, sys.maxunicode + 1, 997),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert encode_with_model(bpe_model, texts) == encode_with_library(
        bpe_library, texts
    )


def test_concatenated_token_pairs_match_library(bpe_model, bpe_library):
    vocab = [token.decode(errors="ignore") for token in bpe_model.labels.to_pylist()]
    rng = random.Random(1)
    texts = [token + rng.choice(vocab).lstrip() for token in vocab]
    assert encode_with_model(bpe_model, texts) == encode_with_library(
        bpe_library, texts
    )


def test_edge_case_and_long_texts_round_trip(spark, bpe_model, bpe_library):
    long_word = "".join(random.Random(2).choices("acgt", k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        END_OF_TEXT,
        generate_text(0, 500_000),
        long_word,
        "-" * 100_001,
        " " * 50_000,
    ]
    rows = [(None if i % 2 else 7, text) for i, text in enumerate(texts + texts[:4])]
    input_df = add_passthrough_columns(
        documents(spark, rows), "found", "n_tokens", "decoded"
    )
    result_df = bpe.decode(bpe.encode(input_df, bpe_model), bpe_model)
    added_columns = ("token_ids", "n_tokens", "decoded")
    assert_columns_preserved(
        result_df.drop(*added_columns), input_df.drop(*added_columns), "found"
    )
    actual = result_df.select("text", *added_columns).toArrow().to_pydict()
    assert len(actual["text"]) == len(rows)
    assert actual["token_ids"] == encode_with_library(bpe_library, actual["text"])
    assert actual["n_tokens"] == list(map(len, actual["token_ids"]))
    assert actual["decoded"] == [text or "" for text in actual["text"]]


def test_decoding_arbitrary_ids_matches_library(spark, bpe_model, bpe_library):
    rng = random.Random(3)
    candidate_ids = [*range(94, 256), 262, 50_256, 60_000]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(5000)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5, 262])]
    result = collect_by_id(
        bpe.decode(table(spark, rows, "doc_id bigint, token_ids array<int>"), bpe_model)
    )
    expected = bpe_library.decode_batch(sequences, skip_special_tokens=False)
    assert [result[doc_id]["decoded"] for doc_id, _ in rows] == [*expected, "", " the"]


def test_empty_input_returns_no_rows(spark, bpe_model):
    assert (
        bpe.encode(documents(spark, []), bpe_model, with_decoded=True).collect() == []
    )


def test_rejects_missing_or_unsupported_tokenizers(tmp_path, bpe_library):
    with pytest.raises(MissingInputError):
        load_bpe(str(tmp_path / "own.json"))
    tokenizer_config = json.loads(bpe_library.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "own.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(InvalidInputError, match="changes the text"):
        load_bpe(str(tmp_path / "own.json"))
    with pytest.raises(InvalidInputError, match="merged before it is made"):
        compile_merges([b"a", b"b", b"ab", b"aba"], [(2, 0), (0, 1)])
