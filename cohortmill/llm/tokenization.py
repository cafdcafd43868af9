"""Load tokenizer files and apply their tokenizers to text columns."""

import codecs
import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from cohortmill.llm.arrays import flatten_lists
from cohortmill.llm.tables import cache_per_worker
from cohortmill.llm.words import BYTE_SYMBOLS, WordCache, preserves_letter_runs

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_MAX_FILE_BYTES = 64 * 2**20

# Latin or Cyrillic letters with optional leading whitespace and trailing punctuation. Each group is one pre-token.
_PLAIN_WORD = re.compile(
    r"(\n?)( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0400-\u0481]+)([.,]?)"
)

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The file is read on the driver and broadcast, so executors need the library but not the file.
    """

    suffix: str
    contents: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str) -> "TokenizerFile":
        """Read a tokenizer file of at most 64 MB. Relative paths are resolved against TOKENIZER_DIR."""
        path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
        if (
            path.suffix not in (".json", ".model")
            or path.stat().st_size > _MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a .json or .model tokenizer of at most {_MAX_FILE_BYTES} bytes"
            )
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token ids: the file contents and the library version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.contents
        ).hexdigest()

    def on_workers(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a getter for the per-worker encoder, which does not add special tokens, truncate or pad."""
        return cache_per_worker(
            spark,
            json_encoder if self.suffix == ".json" else _piece_encoder,
            self.contents,
        )


def json_encoder(contents: bytes) -> Encoder:
    """Build an encoder backed by the tokenizers library and a word-level cache."""
    tokenizer = tokenizers.Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(contents)
    tokenize = tokenizer.model.tokenize
    has_fast_path = preserves_letter_runs(config)

    def encode_word(word: str) -> list[int]:
        # The library spends two thirds of its time on pre-tokenization and offset tracking, which plain words can skip.
        if has_fast_path and (match := _PLAIN_WORD.fullmatch(word)):
            parts = [
                codecs.charmap_decode(part.encode(), "strict", BYTE_SYMBOLS)[0]
                for part in match.groups()
                if part
            ]
            return [token.id for part in parts for token in tokenize(part)]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordCache(config, encode_word).encode


def _piece_encoder(contents: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=contents)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), pa.list_(pa.int32())
    )


def append_end_id(encoded: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the flat little-endian uint32 ids and the document offsets."""
    ids, offsets = flatten_lists(encoded)
    return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )
