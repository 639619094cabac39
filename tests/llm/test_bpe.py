"""Tests that compare the streaming BPE encoder and decoder with the tokenizers library."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgelens.llm import bpe, queries
from lodgelens.llm.settings import resolve_tokenizer_path
from lodgelens.llm.transducer import StreamDecoder, StreamEncoder
from lodgelens.llm.vocabulary import Vocabulary, sufficient_lookahead
from tests.llm.corpus import documents, edge_case_rows, sha256
from tests.support.frames import assert_same_rows, table, values

# Fragments that could be split across a chunk boundary.
FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "'",
    "ll",
    "s",
    "!",
    " ",
    "\n",
    "\x85",
    "\x1c",
    "\u0301",
    "\u0338",
]
FRAGMENTS += [
    "e",
    "E",
    "Σ",
    "İ",
    "\u1112",
    "\u1161",
    "\u11ab",
    "7",
    "½",
    "😀",
    "\u07fd",
    "\u088f",
    "\ua7cb",
    "ab" * 170,
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return Vocabulary.read(path), Tokenizer.from_file(path)


def encode_in_chunks(vocabulary, text, chunk_size):
    encoder = StreamEncoder(vocabulary)
    packed = [
        encoder.feed(text[pos : pos + chunk_size], final=False)
        for pos in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(
        b"".join(packed) + encoder.feed("", final=True), np.int32
    ).tolist()


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, step=st.sampled_from([1, 2, 3, 7, 1000]))
def test_token_ids_match_reference_for_any_chunk_size(both, text, step):
    vocabulary, reference = both
    assert (
        encode_in_chunks(vocabulary, text, step)
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_encoder_buffer_stays_bounded_for_very_long_word(both):
    vocabulary, reference = both
    rng = random.Random(1)
    text = "".join(
        rng.choice(["a", "aa", "the", "ing", "ha", "é"]) for _ in range(10_000)
    )
    encoder, packed = StreamEncoder(vocabulary), b""
    for pos in range(0, len(text), 100):
        packed += encoder.feed(text[pos : pos + 100], final=False)
        assert encoder.held <= 5 * vocabulary.lookahead
    assert (
        np.frombuffer(packed + encoder.feed("", final=True), np.int32).tolist()
        == reference.encode(text).ids
    )


def test_lookahead_covers_merge_chain_where_first_token_depends_on_last_character():
    with open(resolve_tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file) | {"added_tokens": []}
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [[letters[i], letters[i + 1]] for i in reversed(range(25))]
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "merges": merges,
        "vocab": byte_vocab | {a + b: 256 + i for i, (a, b) in enumerate(merges)},
    }
    vocabulary = Vocabulary.of(config)
    reference = Tokenizer.from_str(json.dumps(config))
    assert vocabulary.lookahead == 25
    text = "".join(letters[: 26 - i % 3] for i in range(100))
    assert encode_in_chunks(vocabulary, text, 1) == reference.encode(text).ids


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before the one that makes it"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = StreamDecoder([b"a\xf0", b"\x9f\x98", b"\x80", b"\xff"])
    chunks = [
        decoder.feed(np.array([token_id]), final=False)
        for token_id in (0, 1, 99, 2, 3, 0)
    ]
    assert [*chunks, decoder.feed(np.array([]), final=True)] == [
        "a",
        "",
        "",
        "😀",
        "\ufffd",
        "a",
        "\ufffd",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, both):
    vocabulary, reference = both
    encoded = bpe.encode(
        documents(spark, edge_case_rows()), vocabulary, chunk_chars=1000
    )
    decoded_rows = bpe.decode(encoded, vocabulary, chunk_ids=7).collect()
    assert len(decoded_rows) == len(edge_case_rows())
    for row in decoded_rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
        assert vocabulary.folds or row.decoded == (row.text or "")
    assert bpe.with_round_trip(documents(spark, []), vocabulary).collect() == []


def test_readable_decoding_skips_null_and_unknown_ids(spark):
    vocabulary = Vocabulary.read(resolve_tokenizer_path("word_bpe_49k.json"))
    ids = encode_in_chunks(vocabulary, "Grüße,  Welt", 99)
    encoded = table(
        spark,
        "no int, token_ids array<int>",
        enumerate([ids, None, [None, -1, 10**6, *ids]]),
    )
    assert values(bpe.decode(encoded, vocabulary, readable=True), "decoded") == [
        "grüße , welt ",
        "",
        "grüße , welt ",
    ]


def test_round_trip_matches_reference_on_stored_documents(
    spark, data_dir, stored_texts
):
    reference = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in stored_texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)
