"""Load a byte-level BPE tokenizer from a `tokenizers` JSON file or a `tiktoken` rank file."""

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from wattline.errors import InvalidInputError, MissingInputError
from wattline.llm.bpe_words import character_kinds
from wattline.llm.merge_automaton import MergeAutomaton, compile_merges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_MATCH_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BpeModel:
    """A BPE model: token bytes by id, compiled merges, and `added` tokens such as end-of-text."""

    labels: pa.BinaryArray
    automaton: MergeAutomaton
    added: dict[bytes, int]
    character_kinds: np.ndarray


def load_bpe(path: str | None = None) -> BpeModel:
    """Load and compile a tokenizer, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    The tokenizer must use the standard byte-level split pattern and must not modify the text.
    Truncation, padding and post-processing settings are ignored.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ.get("TOKENIZER_DIR", "")) / DEFAULT_TOKENIZER
    )
    if not file.is_file():
        raise MissingInputError(f"{file} does not exist")
    config = json.loads(file.read_bytes())
    if errors := _find_config_errors(config):
        raise InvalidInputError(f"unsupported tokenizer: it {', '.join(errors)}")

    vocabulary = config["model"]["vocab"]
    char_to_byte = _build_byte_alphabet()
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    labels = [b""] * (max(*vocabulary.values(), *added_tokens.values()) + 1)
    for entry, token_id in vocabulary.items():
        is_byte_level = char_to_byte.keys() >= set(entry)
        labels[token_id] = (
            bytes(map(char_to_byte.get, entry)) if is_byte_level else entry.encode()
        )
    merges = [
        (vocabulary[left], vocabulary[right]) for left, right in _parse_merges(config)
    ]
    return _compile_model(labels, merges, added_tokens)


def load_ranks(path: str, special_tokens: Mapping[str, int] | None = None) -> BpeModel:
    """Load and compile a rank file with one base64-encoded token and its id per line.

    Rank files define neither `special_tokens` nor a split pattern; the standard byte-level pattern
    is used. They also omit merges, so each token's merge is reconstructed from lower-ranked tokens.
    The file is rejected if a merge cannot be reconstructed or a single-byte token is missing.
    """
    if not Path(path).is_file():
        raise MissingInputError(f"{path} does not exist")
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(entry): int(rank) for entry, rank in lines}
    added_tokens = {
        text.encode(): token_id for text, token_id in (special_tokens or {}).items()
    }
    ids = [*ranks.values(), *added_tokens.values()]
    if len(set(ids)) < len(ids) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise InvalidInputError(
            "unsupported tokenizer: it repeats an id or lacks some bytes"
        )

    labels = [b""] * (max(ids) + 1)
    for label, token_id in ranks.items():
        labels[token_id] = label
    merges = [_find_last_merge(label, ranks) for label in labels if len(label) > 1]
    return _compile_model(labels, merges, added_tokens)


def _find_last_merge(label: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two token ids that remain after applying all lower-ranked merges to `label`."""
    parts = [bytes([byte]) for byte in label]
    target_rank = ranks[label]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(a + b, target_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= target_rank:
            raise InvalidInputError(f"unsupported tokenizer: no merge makes {label!r}")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _compile_model(
    labels: list[bytes], merges: list[tuple[int, int]], added_tokens: dict[bytes, int]
) -> BpeModel:
    automaton = compile_merges(labels, merges)
    for label, token_id in added_tokens.items():
        labels[token_id] = label
    return BpeModel(
        pa.array(labels, pa.binary()), automaton, added_tokens, character_kinds()
    )


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _parse_merges(config: dict[str, Any]) -> list[tuple[str, ...]]:
    raw_merges = config["model"].get("merges", [])
    return [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in raw_merges
    ]


def _find_config_errors(config: dict[str, Any]) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merges = _parse_merges(config)
    checks = {
        "is not byte-level BPE": not merges or pre_tokenizer.get("type") != "ByteLevel",
        "changes the text": config["normalizer"]
        or pre_tokenizer.get("add_prefix_space"),
        "does not split words": not pre_tokenizer.get("use_regex", True),
        "lacks some bytes": any(
            char not in model["vocab"] for char in _build_byte_alphabet()
        ),
        "repeats a merge": len(set(merges)) < len(merges),
        **{f"uses {option}": model.get(option) for option in _MODEL_OPTIONS},
        **{
            f"uses {option}": any(token.get(option) for token in config["added_tokens"])
            for option in _MATCH_OPTIONS
        },
    }
    return [message for message, failed in checks.items() if failed]
