"""Backtracking byte-pair encoding (BPE) and offset-table decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that BPE
encodes the pair's concatenated text as those same two tokens. The encoder therefore does not replay merges. It picks
the longest token compatible with the previous one and backtracks at a dead end. It never advances to a position twice,
so runtime is linear in word length. Only normalisation and pre-tokenization are delegated to the tokenizers library.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from cohortmill.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    chunk_by_size,
    split_batches,
)
from cohortmill.llm.tables import cache_per_worker, select_id_and_text
from cohortmill.llm.tokenization import TokenizerFile
from cohortmill.llm.words import (
    BYTE_SYMBOLS,
    WordCache,
    is_literal,
    get_component_steps,
)

_NONE = -1
_MAX_PAIRS = 2**19
_DECODE_BATCH_SIZE = 2**18


class BacktrackingEncoder:
    """Encodes a single byte-level word using the merges in a tokenizer file's ``model`` section."""

    def __init__(self, model: Mapping):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        # A space is never a byte-level symbol, so it is safe to use as the end-of-word marker.
        self._word_end = " " if suffix else ""
        token_texts = {vocabulary[symbol]: symbol for symbol in BYTE_SYMBOLS}
        token_texts |= {
            vocabulary[symbol + suffix]: symbol + self._word_end
            for symbol in BYTE_SYMBOLS
            if suffix
        }
        self._rank_of_merge: dict[tuple[int, int], int] = {}
        self._origin = dict.fromkeys(token_texts, (_NONE, _NONE, _NONE))
        for rank, merge in enumerate(model["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token_id = (
                vocabulary[token] for token in (*parts, "".join(parts))
            )
            if (
                token_id in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    "every token must come from one merge of earlier tokens"
                )
            self._origin[token_id] = rank, left, right
            # The token is unreachable if an earlier merge always crosses the boundary between its two parts.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token_id] = token_texts[left] + token_texts[right]
            self._rank_of_merge[left, right] = rank
        self._index(token_texts)
        self._compatible: dict[int, bool] = {}

    def _index(self, token_texts: Mapping[int, str]) -> None:
        """Build the Aho-Corasick automaton and record each token's length and longest proper-prefix token."""
        self._automaton = ahocorasick.Automaton()
        for token_id, text in token_texts.items():
            self._automaton.add_word(text, token_id)
        self._automaton.make_automaton()
        self._length, self._shorter = (
            [_NONE] * (max(token_texts) + 1) for _ in range(2)
        )
        for token_id, text in token_texts.items():
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._length[token_id] = len(text)
            self._shorter[token_id] = next(
                (self._automaton.get(p) for p in prefixes if p in self._automaton),
                _NONE,
            )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority, by undoing their merges in reverse order."""
        rank_limit = math.inf
        while self._rank_of_merge.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank != _NONE:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible. Results are cached lazily because few possible pairs ever occur."""
        cache_key = left << 32 | right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _MAX_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word."""
        word += self._word_end
        lengths = self._length
        next_prefix = self._shorter
        word_length = len(word)
        longest_match = [_NONE] * (word_length + 1)
        for end_index, token_id in self._automaton.iter(word):
            longest_match[end_index + 1 - lengths[token_id]] = token_id

        ids: list[int] = []
        dead_ends: set[int] = set()
        position, token_id = 0, longest_match[0]
        while position < word_length:
            if token_id == _NONE:
                dead_ends.add(position)
                position -= lengths[ids[-1]]
                token_id = next_prefix[ids.pop()]
            elif position + lengths[token_id] in dead_ends or (
                ids and not self.compatible(ids[-1], token_id)
            ):
                token_id = next_prefix[token_id]
            else:
                ids.append(token_id)
                position += lengths[token_id]
                token_id = longest_match[position]
        return ids


class Codec:
    """Encodes and decodes Arrow columns as the tokenizers library does with the same byte-level BPE file."""

    def __init__(self, tokenizer_json: bytes):
        config = _parse_and_validate_tokenizer(tokenizer_json)
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._normalise = (
            hf_tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._encoder = BacktrackingEncoder(config["model"])
        self.encode = WordCache(config, self._encode_text).encode

        self._decodes_bytes = config["decoder"] is not None
        bytes_by_id = {
            token_id: self._spell(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self._sizes = np.fromiter(map(len, token_bytes), np.int32)
        self._offset_table = binary_array(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            sizes_to_offsets(self._sizes),
        )

    def _spell(self, token: str) -> bytes:
        is_byte_level = self._decodes_bytes and token not in self._added
        return (
            bytes(map(BYTE_SYMBOLS.index, token)) if is_byte_level else token.encode()
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._split(self._normalise(part)):
                    ids += self._encoder.encode(word)
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the token strings with spaces."""
        texts = []
        for row_slice in chunk_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_SIZE
        ):
            ids, offsets = flatten_lists(id_lists[row_slice])
            in_vocab = (ids >= 0) & (ids < len(self._sizes))
            in_vocab[in_vocab] = self._sizes[ids[in_vocab].astype(np.int32)] > 0
            token_bytes = list_array(
                self._offset_table.take(ids[in_vocab].astype(np.int32)),
                sizes_to_offsets(in_vocab)[offsets],
            )
            joined = pc.binary_join(token_bytes, b"" if self._decodes_bytes else b" ")
            texts += [text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(texts, pa.string())


def _parse_and_validate_tokenizer(tokenizer_json: bytes) -> dict:
    """Parse a tokenizer file, rejecting features that would make the output differ from the tokenizers library."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or "ByteLevel"
        not in [
            step["type"]
            for step in get_component_steps(config["pre_tokenizer"], "pretokenizers")
        ]
        or [step["type"] for step in get_component_steps(config["decoder"], "decoders")]
        not in ([], ["ByteLevel"])
        or not all(map(is_literal, config["added_tokens"]))
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return config


def encode_documents(
    docs_df: DataFrame, tokenizer: TokenizerFile, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, adding the round-trip ``decoded`` text if ``and_decode`` is set.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty text produces
    no ids, and long text is not truncated. Null and duplicate doc_ids are passed through. Other columns are ignored,
    and empty input produces empty output. No shuffle is required.
    """
    _parse_and_validate_tokenizer(tokenizer.contents)
    get_codec = cache_per_worker(docs_df.sparkSession, Codec, tokenizer.contents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", get_codec().decode(encoded["ids"]))
                if and_decode
                else encoded
            )

    return select_id_and_text(docs_df).mapInArrow(
        encode,
        "doc_id long, ids array<int>" + (", decoded string" if and_decode else ""),
    )


def decode_documents(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    """
    _parse_and_validate_tokenizer(tokenizer.contents)
    get_codec = cache_per_worker(encoded_df.sparkSession, Codec, tokenizer.contents)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    return encoded_df.selectExpr("CAST(doc_id AS long) AS doc_id", "ids").mapInArrow(
        decode, "doc_id long, text string"
    )
