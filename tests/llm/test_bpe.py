"""Tests for the backtracking BPE encoder, decoder and word cache against the tokenizers library."""

import json
import random
import time
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cohortmill.llm import words
from cohortmill.llm.bpe import (
    BacktrackingEncoder,
    Codec,
    decode_documents,
    encode_documents,
)
from cohortmill.llm.tokenization import BYTE_BPE, WORD_BPE, TokenizerFile, json_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_reference_tokenizer,
    reference_token_ids,
    make_edge_case_docs,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r.,'<!aZ7é́  　\x85\x1f",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=5,
)


@cache
def coders(name):
    contents = TokenizerFile.load(name).contents
    return load_reference_tokenizer(name), Codec(contents), json_encoder(contents)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
@example(texts=["ends in a gap\n\n", "next"])
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, codec, cached_encode = coders(name)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected_ids
    assert cached_encode(pa.array(texts, pa.string())).to_pylist() == expected_ids
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_reference_with_competing_and_unreachable_merges(seed):
    rng = random.Random(seed)
    tokens = list("ab")
    merges = []
    while len(merges) < 40:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: i
        for i, token in enumerate(
            {*tokenizers.pre_tokenizers.ByteLevel.alphabet(), *tokens}
        )
    }
    model = tokenizers.models.BPE(vocabulary, merges)
    encoder = BacktrackingEncoder({"vocab": vocabulary, "merges": merges})
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randint(1, 40)))
        assert encoder.encode(word) == [token.id for token in model.tokenize(word)]


def test_very_long_word_encodes_in_linear_time():
    reference, codec, _ = coders(WORD_BPE)
    word = "".join(filter(str.isalpha, generate_text(30_000, 1)))
    start_time = time.process_time()
    ids = codec.encode(pa.array([word])).to_pylist()
    assert time.process_time() - start_time < 20
    assert ids == [reference.encode(word).ids]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(words, "CACHE_BYTES", 100)
    reference, _, encode = coders(BYTE_BPE)
    for text in (generate_text(50, 1), generate_text(60, 1), generate_text(50, 2)):
        assert encode(pa.array([text])).to_pylist() == [reference.encode(text).ids]


@pytest.mark.parametrize(
    "change",
    [
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
                "use_regex": True,
            }
        },
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
        },
    ],
)
def test_skips_text_splitting_when_unsafe_for_tokenizer(change):
    contents = json.dumps(
        json.loads(TokenizerFile.load(BYTE_BPE).contents) | change
    ).encode()
    text = "a,  b.\nc"
    expected_ids = tokenizers.Tokenizer.from_buffer(contents).encode(text).ids
    assert json_encoder(contents)(pa.array([text])).to_pylist() == [expected_ids]


def test_edge_case_documents_round_trip_on_spark(spark):
    docs = make_edge_case_docs()
    tokenizer = TokenizerFile.load(WORD_BPE)
    decode = coders(WORD_BPE)[0].decode
    rows = encode_documents(
        create_documents_df(spark, docs), tokenizer, and_decode=True
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter(
        (doc_id, tuple(ids), decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(docs, reference_token_ids(WORD_BPE, docs))
    )
    assert encode_documents(create_documents_df(spark, []), tokenizer).count() == 0


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    rows = [(1, [31373, None, -1, 99_999, 995]), (2, None), (None, [127, 50256])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>").coalesce(1)
    decoded = decode_documents(encoded_df, TokenizerFile.load(BYTE_BPE)).collect()
    assert decoded == [(1, "hello world"), (2, ""), (None, "�<|endoftext|>")]


def test_rejects_unsupported_tokenizer(spark):
    definition = json.loads(TokenizerFile.load(BYTE_BPE).contents)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level BPE"):
        encode_documents(
            create_documents_df(spark, []),
            TokenizerFile(".json", json.dumps(definition).encode()),
        )
