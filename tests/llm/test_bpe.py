"""Test the trie-based BPE codec against the Hugging Face tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from readnext.llm.bpe import BytePairCodec, WordTrie
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, prose, tokenizer_file

FRAGMENTS = [
    *"a aa the ing s 's 'LL ' 0 00 = - . é 字 😀 <|endoftext|> <|".split(),
    *" \n\x1c\x85\xa0",
    "  ",
    "\r\n",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == expected


def test_encoding_random_token_sequences_matches_reference(codec, library):
    texts = library.decode_batch(
        np.random.default_rng(0).integers(50_256, size=(5_000, 4)).tolist()
    )
    texts += [text.replace(" ", "") for text in texts]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pre_tokenization_matches_reference_for_every_code_point(codec, library, plane):
    code_points = (
        code_point
        for code_point in range(plane << 16, (plane + 1) << 16)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f"a{char}1{char}." for char in map(chr, code_points))
    expected = [end for _, (_, end) in library.pre_tokenizer.pre_tokenize_str(text)]
    assert np.array_equal(
        np.cumsum([len(word) for word in codec.splitter.split(text)]), expected
    )


def test_trie_shares_nodes_for_common_prefixes():
    trie = WordTrie.of(pa.array(["tea", "team", "ten", "to", "way"]))
    assert bytes(trie.labels) == b"teamnoway"
    assert trie.depths.tolist() == [1, 2, 3, 4, 3, 2, 1, 2, 3]
    assert trie.paths.tolist() == [0, 1, 2, 0, 1, 2, 3, 0, 1, 4, 0, 5, 6, 7, 8]


def test_round_trips_edge_case_long_and_duplicate_texts(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 50_000),
        "a" * 20_001,
        " " * 5_000,
        "same <|endoftext|>",
        "same <|endoftext|>",
    ]
    docs = frame(spark, enumerate(texts)).withColumns(
        {"token_ids": lit("old"), "decoded": lit(0)}
    )
    rows = codec.decode(codec.encode(docs)).orderBy("doc_id").collect()
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert codec.round_trip(docs).orderBy("doc_id").collect() == rows
    assert codec.decode(codec.encode(frame(spark, []))).collect() == []


def test_decode_handles_invalid_token_sequences(spark, codec, library):
    sequences = np.random.default_rng(0).integers(90, 260, size=(200, 6)).tolist() + [
        [64, 99_999, 65]
    ]
    df = frame(
        spark,
        enumerate([*sequences, None, [64, None, -1]]),
        "doc_id bigint, token_ids array<int>",
    )
    decoded = [row.decoded for row in codec.decode(df).orderBy("doc_id").collect()]
    assert decoded == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(tokenizer_file("word_bpe_49k.json"))
