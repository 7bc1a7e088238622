"""Pre-tokenization of UTF-8 text into the words that byte-level BPE encodes independently.

A word is an English contraction; a run of letters, digits or other symbols with an optional
leading space; or a run of whitespace. This is the standard split pattern, vectorized over a whole
batch by comparing the classes of adjacent characters.
"""

import sys

import numpy as np
from tokenizers import Regex, pre_tokenizers

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _WHITE: r"\s+"}
_SURROGATES = range(0xD800, 0xE000)

# Suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_kinds() -> np.ndarray:
    """Return the character class of every code point.

    The set of letters varies by Unicode version, so this uses the regex engine of `tokenizers`,
    the library that defines the file format, rather than Python's Unicode tables.
    """
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    matchers = {
        char_class: pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for char_class, pattern in _PATTERNS.items()
    }
    for block_start in range(0, len(char_classes), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            characters = "".join(
                map(chr, range(block_start, block_start + len(_SURROGATES)))
            )
            for char_class, matcher in matchers.items():
                for _, (start, end) in matcher.pre_tokenize_str(characters):
                    char_classes[block_start + start : block_start + end] = char_class
    return char_classes


def find_word_starts(
    text: bytes, boundaries: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts over the byte offsets of `text`, including its end.

    `boundaries` must include both ends of `text`. The segments between them are split independently.
    """
    data = np.frombuffer(text, np.uint8)
    byte_classes = _classify_bytes(text, char_classes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
        data[:-1] != ord(" ")
    )

    is_whitespace = byte_classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        match_ends = apostrophes + 1
        for byte in suffix:
            match_ends = match_ends[~is_boundary[match_ends]]
            match_ends = match_ends[data[match_ends] == byte] + 1
        is_word_start[match_ends - len(suffix)], is_word_start[match_ends] = False, True
    return is_word_start


def _classify_bytes(text: bytes, char_classes: np.ndarray) -> np.ndarray:
    """Assign each byte the class of the character it belongs to."""
    data = np.frombuffer(text, np.uint8)
    byte_classes = np.frombuffer(
        bytearray(text.translate(char_classes[:256].tobytes())), np.uint8
    )
    is_multibyte = data >= 0x80
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[is_multibyte] = char_classes[code_points].repeat(
        2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes
