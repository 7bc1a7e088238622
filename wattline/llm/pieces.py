"""SentencePiece encoding and decoding of documents, without a shuffle.

Each batch is first split between characters that are never adjacent in any vocabulary piece. No
piece can span such a split, so the fragments are deduplicated before `piece_lattice` concatenates
and segments them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from wattline.llm.piece_lattice import PieceLattice
from wattline.llm.piece_model import SPACE_MARK, PieceModel
from wattline.llm.ragged import encode_parts, flatten_lists, split_batch
from wattline.llm.texts import annotate_batches, broadcast

_CHUNK_BYTES = 3 << 20
_CHUNK_IDS = 1 << 20
_MAX_CACHE_BYTES = 16 << 20


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text into SentencePiece ids, adding `token_ids` and `n_tokens`.

    The ids are decoded in the same pass, and `round_trip` flags whether the result matches the
    input. No control tokens are added, and strings such as `<s>` are treated as plain text. Empty
    text yields no ids; null text yields null ids and a token count of 0. Rows are encoded
    independently, so null and duplicate document ids have no effect, and empty input produces
    empty output.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        encoder = Encoder(broadcast_model.value)
        decoder = Decoder(broadcast_model.value)
        for batch in batches:
            for texts in split_batch(batch, pc.binary_length(batch), _CHUNK_BYTES):
                ids = encoder.encode(texts)
                columns = {
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                    "round_trip": pc.equal(decoder.decode(ids), texts).fill_null(True),
                }
                yield pa.record_batch(columns).to_struct_array()

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    text = make_valid_utf8(col("text").cast("string"))
    return annotate_batches(documents, encode_batches, schema, text)


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column.

    For a model with byte fallback and no normalization, this is the exact inverse of `encode`,
    except that U+2581 (SentencePiece's whitespace marker) decodes to a space. A null array yields
    null text. Control tokens are omitted. Unknown, null and out-of-range ids, as well as invalid
    UTF-8 bytes, decode to U+FFFD.
    """
    broadcast_model = broadcast(df.sparkSession, model)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        decoder = Decoder(broadcast_model.value)
        for batch in batches:
            for ids in split_batch(batch, pc.list_value_length(batch), _CHUNK_IDS):
                yield pa.StructArray.from_arrays([decoder.decode(ids)], ["decoded"])

    decoded_df = annotate_batches(
        df, decode_batches, "decoded binary", col("token_ids")
    )
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )


class Encoder:
    """Encodes the batches of one task, with a size-bounded cache of encoded fragments."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.lattice = PieceLattice(model)
        self.normalizer = model.normalizer and SentencePieceProcessor(
            model_proto=model.normalizer
        )
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(b"\xff".join(model.pieces), np.uint8)
        self.may_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized_texts = [
            self._normalized(text.as_py() or "").encode() for text in texts
        ]
        text_offsets = np.cumsum([0, *map(len, normalized_texts)])
        data = np.frombuffer(buffer := b"".join(normalized_texts), np.uint8)

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        ids = encode_parts(buffer, text_offsets, is_boundary, self._ids_of)
        offsets, flat_ids = _merge_unknown(*flatten_lists(ids), self.model.unknown_id)
        return pa.ListArray.from_arrays(offsets, flat_ids, mask=texts.is_null())

    def _normalized(self, text: str) -> str:
        """Normalize text for the model. Only normalization rules are delegated to SentencePiece."""
        if self.normalizer:
            text = self.normalizer.normalize(text)
        elif text and self.model.adds_leading_space:
            text = " " + text
        return text.replace(SPACE_MARK, " ")

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids, segmenting only cache misses.

        Cached fragments are dictionary-encoded first, so the misses end up last in the dictionary.
        """
        if self.known.nbytes + self.known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self.known)
        dict_encoded = pa.concat_arrays([self.known, fragments]).dictionary_encode()
        new_fragments = dict_encoded.dictionary[n_cached:]
        order = pc.sort_indices(new_fragments)
        new_ids = self.lattice.segment(new_fragments.take(order).to_pylist()).take(
            pc.sort_indices(order)
        )
        self.known = dict_encoded.dictionary
        self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        return self.known_ids.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))


class Decoder:
    """Decodes batches of token ids to bytes, stripping the leading space added during encoding."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.surfaces = pa.array(model.surfaces, pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.model.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.model.unknown_id,
        )
        offsets = np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0))].astype(
            np.int32
        )
        pieces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(flat_ids), mask=ids.is_null()
        )
        decoded = pc.binary_join(pieces, b"")
        if not self.model.adds_leading_space:
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def _merge_unknown(
    offsets: np.ndarray, ids: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive unknown ids within each text into a single token."""
    if not (is_unknown := ids == unknown_id).any():
        return offsets, ids
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, offsets
    )
    return offsets - duplicate_indices.searchsorted(offsets).astype(
        np.int32
    ), np.delete(ids, duplicate_indices)
