import base64
import os
import unicodedata
from functools import cache

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.bpe import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_texts,
    load_vocabulary,
)
from tests.frames import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_packed_texts,
    make_docs_df,
    to_sorted_tuples,
)


@cache
def tokenizers(file_name=DEFAULT_RANKS_FILE):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    with open(path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    reference = tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return load_vocabulary(path), reference.encode_ordinary


def assert_matches_reference_encoding(texts, file_name=DEFAULT_RANKS_FILE):
    vocabulary, reference_encode = tokenizers(file_name)
    actual = encode_texts(to_packed_texts(texts), vocabulary).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference_encode(text)
    ] == []


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("ab '\n=-0sé\x1c\x85\xa0"), min_size=1, max_size=8))
def test_encoding_matches_tiktoken_on_arbitrary_text(texts):
    assert_matches_reference_encoding(texts)


@pytest.mark.parametrize(
    "file_name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_merges_match_tiktoken_for_every_token(file_name):
    tokens = [
        token.decode(errors="ignore")
        for token in tokenizers(file_name)[0].tokens.to_pylist()
    ]
    assert_matches_reference_encoding(
        [token + token.lstrip() for token in tokens], file_name
    )


def test_character_classes_match_tiktoken():
    """The two libraries use different Unicode versions, so only already assigned characters are compared."""
    characters = [
        chr(code)
        for code in range(0x34000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    samples = [f"{character}'s\n\n{character}" for character in characters]
    assert_matches_reference_encoding(
        [" ".join(samples[start : start + 16]) for start in range(0, len(samples), 16)]
    )


def test_repeated_symbols_merge_left_to_right():
    assert_matches_reference_encoding(
        [
            symbol * count
            for symbol in ("a", "=", " ", "0", "ab", "é")
            for count in range(1, 70)
        ]
    )


def test_rejects_ranks_with_invalid_merge_order():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
    with pytest.raises(ValueError, match="no merge order"):
        encode_texts(to_packed_texts(["abcd"]), Vocabulary(ranks))


def test_edge_case_rows_round_trip(spark):
    vocabulary, reference_encode = tokenizers()
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>")]
    encoded_df = encode(
        make_docs_df(spark, rows),
        vocabulary,
        round_trip=True,
        carry=["doc_id", "token_ids"],
    )
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(encoded_df.collect()) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        decode(encoded_df, vocabulary).collect()
    ) == to_sorted_tuples(row[::2] for row in expected)


def test_decode_handles_invalid_token_ids_and_empty_input(spark):
    vocabulary, _ = tokenizers()
    ids_df = make_df(
        spark,
        enumerate([None, [], [64, None], [-1], [10**6]], 1),
        "doc_id int, token_ids array<int>",
    )
    assert collect_sorted_tuples(decode(ids_df, vocabulary)) == [
        (1, b""),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
    ]
    assert (
        decode(encode(make_docs_df(spark, []), vocabulary), vocabulary).collect() == []
    )
