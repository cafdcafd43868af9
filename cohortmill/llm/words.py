"""Encode each distinct word of a corpus once per worker instead of once per occurrence.

A BPE tokenizer pre-tokenizes text with a regex and never merges across pre-token boundaries. Text can therefore be
split at any guaranteed boundary, and concatenating the token ids of the parts gives the ids of the full text.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    chunk_by_size,
)

CACHE_BYTES = 48 * 2**20
_ENCODE_BATCH_SIZE = 2**16

# A byte-level vocabulary maps printable bytes to themselves, and the rest to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_CHARACTER_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Pre-tokenizers for which the word splitting below is known to be safe, each with the normalizers that may precede it.
_SAFE_STEPS = [
    ([{**_BYTE_LEVEL, "use_regex": True}], _CHARACTER_NORMALIZERS),
    (
        [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        [*_CHARACTER_NORMALIZERS, _COLLAPSE_WHITESPACE],
    ),
]

_GAP = 1
_OPENS_WORD = 2
_ALPHANUMERIC = 4
_STOP = 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def get_component_steps(component: Mapping | None, steps_key: str) -> list[Mapping]:
    """List the steps of a normalizer or pre-tokenizer config, which may be absent, a single step or a sequence."""
    return component.get(steps_key, [component]) if component else []


def _byte_classes(config: Mapping) -> np.ndarray:
    """Return the bit flags for each byte value. Unsupported tokenizers get all zeros, which disables splitting."""
    classes = np.zeros(256, np.uint8)
    added_tokens = config["added_tokens"]
    classes[0x21:] = _OPENS_WORD
    classes[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = 0
    classes[list(b" \n")] |= _GAP
    classes[list(b".,")] |= _STOP
    classes[[value for value in range(128) if chr(value).isalnum()]] |= _ALPHANUMERIC
    normalizers = get_component_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_component_steps(config["pre_tokenizer"], "pretokenizers")
    is_safe = (
        any(
            pre_tokenizers == known and all(step in allowed for step in normalizers)
            for known, allowed in _SAFE_STEPS
        )
        and not config["model"].get("dropout")
        and all(
            is_literal(token) and not set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    )
    return classes * np.uint8(is_safe)


def preserves_letter_runs(config: Mapping) -> bool:
    """Return whether a run of letters and its leading space reach the tokenizer's model unsplit and unchanged."""
    return (
        _byte_classes(config).any()
        and (config["normalizer"], config["pre_tokenizer"])
        == (None, {**_BYTE_LEVEL, "use_regex": True})
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


def is_literal(added_token: Mapping) -> bool:
    """Return whether an added token matches exactly its own characters, regardless of context."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


class WordCache:
    """Encodes texts by splitting them into words and calling ``encode_word`` only on cache misses.

    The cache is cleared once it exceeds ``CACHE_BYTES``.
    """

    def __init__(self, config: Mapping, encode_word: Callable[[str], list[int]]):
        self._classes = _byte_classes(config)
        self._encode_word = encode_word
        self._clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids, id_offsets = flatten_lists(
            self._ids.take(cache_indices).take(words.indices)
        )
        return list_array(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _clear(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before the last space or newline of a run, and before a word-final period or comma."""
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        current, following = classes[:-1], classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (current & _GAP > 0) & (following & _OPENS_WORD > 0)
        # The byte after the end of a text belongs to the next text, so it must not end a whitespace run.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= (current & _ALPHANUMERIC > 0) & (following & _STOP > 0)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's index in the cache."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = [
            pa.array(
                list(
                    map(
                        self._encode_word,
                        new_words[chunk].cast(pa.string()).to_numpy(False),
                    )
                ),
                self._ids.type,
            )
            for chunk in chunk_by_size(
                pc.binary_length(new_words).to_numpy(), _ENCODE_BATCH_SIZE
            )
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices
