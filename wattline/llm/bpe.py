"""Shuffle-free byte-level BPE encoding and decoding of documents using a compiled automaton.

The automaton is compiled once and broadcast; its size depends only on the vocabulary. Each task
splits every batch into words and deduplicates them before running the automaton.
"""

import re
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wattline.llm import ragged
from wattline.llm.bpe_model import BpeModel
from wattline.llm.bpe_words import find_word_starts
from wattline.llm.texts import annotate_batches, broadcast, text_bytes

_CHUNK_BYTES = 1 << 20
_CHUNK_IDS = 1 << 20
_TRAVERSAL_CHUNK_BYTES = 1 << 17
_IDS_TYPE = pa.list_(pa.int32())


def encode(
    documents: DataFrame,
    model: BpeModel,
    match_added: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each full text, adding `token_ids` and `n_tokens`.

    No special tokens are prepended or appended. Strings such as `<|endoftext|>` are encoded as
    added tokens, or as plain text if `match_added` is false. `with_decoded` also adds the output
    column of `decode` in the same pass.

    Null or empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Time and memory
    are linear in text length, even for a single long word. Rows are encoded independently, so null
    or duplicate document ids have no effect, and empty input returns no rows.
    """
    model_bc = broadcast(documents.sparkSession, model)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for batch in batches:
            for texts in ragged.split_batch(
                batch, pc.binary_length(batch), _CHUNK_BYTES
            ):
                ids = encode_batch(texts, model_bc.value, match_added)
                columns = {
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                }
                if with_decoded:
                    columns["decoded"] = emit_labels(ids, model_bc.value)
                yield pa.record_batch(columns).to_struct_array()

    schema = "token_ids array<int>, n_tokens bigint"
    if not with_decoded:
        return annotate_batches(documents, encode_batches, schema, text_bytes())
    return _cast_decoded_to_string(
        annotate_batches(
            documents, encode_batches, f"{schema}, decoded binary", text_bytes()
        )
    )


def decode(df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column. This is the exact inverse of `encode`.

    Added tokens decode to their strings. Null and unknown ids are skipped, a null list decodes to
    an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_bc = broadcast(df.sparkSession, model)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for batch in batches:
            for ids in ragged.split_batch(
                batch, pc.list_value_length(batch), _CHUNK_IDS
            ):
                yield pa.StructArray.from_arrays(
                    [emit_labels(ids, model_bc.value)], ["decoded"]
                )

    return _cast_decoded_to_string(
        annotate_batches(df, decode_batches, "decoded binary", col("token_ids"))
    )


def emit_labels(ids: pa.ListArray, model: BpeModel) -> pa.BinaryArray:
    """Concatenate the token bytes for each list of ids, skipping unknown ids."""
    offsets, flat_ids = ragged.flatten_lists(ids)
    unknown_indices = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(model.labels)))
    offsets = offsets - unknown_indices.searchsorted(offsets)
    return ragged.decode_ids(
        model.labels, offsets, np.delete(flat_ids, unknown_indices)
    )


def encode_batch(texts: pa.Array, model: BpeModel, match_added: bool) -> pa.ListArray:
    """Encode texts to token ids. Added tokens are separate words and are dictionary-encoded first."""
    added_tokens = model.added if match_added else {}
    offsets, data = ragged.flatten_bytes(texts)
    spans = _find_spans(added_tokens, data, offsets)
    is_word_start = find_word_starts(
        data, np.append(offsets, spans), model.character_kinds
    )
    is_word_start[ragged.ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = pa.concat_arrays(
            [pa.array(list(added_tokens), pa.binary()), words]
        ).dictionary_encode()
        distinct = dict_encoded.dictionary[len(added_tokens) :]
        chunks = ragged.split_batch(
            distinct, pc.binary_length(distinct), _TRAVERSAL_CHUNK_BYTES
        )
        encoded_chunks = map(model.automaton.paths, chunks)
        ids = pa.concat_arrays(
            [
                pa.array([[token_id] for token_id in added_tokens.values()], _IDS_TYPE),
                *encoded_chunks,
            ]
        )
        return ids.take(dict_encoded.indices[len(added_tokens) :])

    return ragged.encode_parts(data, offsets, is_word_start, encode_words)


def _find_spans(
    strings: Collection[bytes], data: bytes, offsets: np.ndarray
) -> np.ndarray:
    """Return the spans of `strings` within each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    text_ranges = pairwise(offsets) if strings and pattern.search(data) else ()
    spans = [
        match.span()
        for text_range in text_ranges
        for match in pattern.finditer(data, *text_range)
    ]
    return np.array(spans, np.int32).reshape(-1, 2)


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
