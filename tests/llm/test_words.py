"""Test the vectorised text helpers against regular expressions and the tokenizers library."""

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallygrid.llm import corpus
from tallygrid.llm.tokenizer import Encoder
from tallygrid.llm.words import Ragged, Words, hash_terms, shingles
from tests.llm.texts import prose

FRAGMENTS = [
    *"aB \n\t\r\x1c.,!'-_09é漢😀İΣ́  \u0085",
    "  ",
    "'s",
    "'re",
    "<|endoftext|>",
    "<|",
    "z" * 45,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


def to_sliced_array(texts: list[str | None]) -> pa.Array:
    """Return the texts as an Arrow array with a non-zero offset, since batches are often slices."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@pytest.mark.parametrize(
    ("split", "pattern"),
    [
        (Words.between_spaces, r"[^\x20\x09-\x0D]+"),
        (Words.alphanumeric, r"[^\W_]+"),
        (Words.lines, r"[^\n]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_word_splitting_matches_regex(split, pattern, texts):
    words = split(to_sliced_array(texts))
    strings = words.to_arrow().to_pylist()
    assert list(Ragged(strings, words.bounds)) == [
        re.findall(pattern, text or "") for text in texts
    ]
    hashes = words.hashes().values.tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=8), max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashes_map_one_to_one_to_ngrams(texts, width):
    shingle_hashes = shingles(
        Words.between_spaces(
            to_sliced_array([" ".join(text) for text in texts])
        ).hashes(),
        width,
        True,
    )
    ngrams_per_text = [
        [
            tuple(text[start : start + width])
            for start in range(max(len(text) - width + 1, bool(text)))
        ]
        for text in texts
    ]
    assert shingle_hashes.sizes.tolist() == [len(ngrams) for ngrams in ngrams_per_text]
    assert shingle_hashes.distinct().sizes.tolist() == [
        len(set(ngrams)) for ngrams in ngrams_per_text
    ]
    all_ngrams = [ngram for ngrams in ngrams_per_text for ngram in ngrams]
    assert (
        len(set(zip(all_ngrams, shingle_hashes.values)))
        == len(set(all_ngrams))
        == len(set(shingle_hashes.values))
    )


def test_hash_terms_ignores_case_and_punctuation():
    lower, upper = hash_terms(to_sliced_array(["große οδός été", "«GROSSE» ΟΔΌΣ—ÉTÉ!"]))
    assert len(lower) == 3 and lower.tolist() == upper.tolist()


@pytest.mark.parametrize("name", ["byte_bpe", "word_bpe"])
def test_per_word_encoding_matches_full_text_encoding(request, name):
    vocabulary = request.getfixturevalue(name)
    encoder = Encoder(vocabulary.tokenizer, memory_bytes=2000)
    assert encoder.cuts_words

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_matches_tokenizer(texts):
        expected = [[*vocabulary.ids(text), 2] for text in texts]
        assert [
            ids.tolist() for ids in encoder.encode(to_sliced_array(texts), end_id=2)
        ] == expected
        assert encoder.count(to_sliced_array(texts)).tolist() == [
            len(ids) - 1 for ids in expected
        ]

    assert_matches_tokenizer()


def test_encoder_falls_back_to_full_text_when_tokenizer_may_merge_words(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe.path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.enable_truncation(3)
    encoder = Encoder(tokenizer)
    text = f"{prose(20, 1)}.\nmore"
    assert not encoder.cuts_words
    assert encoder.encode(to_sliced_array([text])).values.tolist() == byte_bpe.ids(
        f" {text}"
    )


def test_hash_collisions_do_not_affect_token_ids(byte_bpe, monkeypatch):
    monkeypatch.setattr(
        "tallygrid.llm.tokenizer._short_hashes",
        lambda words: np.zeros(len(words), np.uint32),
    )
    encoder = Encoder(byte_bpe.tokenizer)
    for text in (prose(50, 1), prose(50, 2), prose(50, 1)):
        assert encoder.encode(to_sliced_array([text])).values.tolist() == byte_bpe.ids(
            text
        )


def test_encoder_tokenizes_each_distinct_word_once(byte_bpe):
    encoder = Encoder(byte_bpe.tokenizer)
    texts = [f" {prose(300, seed)}" for seed in range(5)]
    encoder.tokenizer = Mock(wraps=byte_bpe.tokenizer)
    for text in texts * 2:
        assert encoder.encode(to_sliced_array([text])).values.tolist() == byte_bpe.ids(
            text
        )
    tokenized_words = [
        word
        for call in encoder.tokenizer.encode_batch_fast.call_args_list
        for word in call.args[0]
    ]
    assert sorted(tokenized_words) == sorted(
        {f" {word}" for text in texts for word in text.split()}
    )


def test_text_slices_batches_by_size_without_dropping_rows():
    texts = to_sliced_array(["aaaa", None, "bbbbbbb", "c" * 50, "", "d"])
    assert [
        np.arange(6)[batch_slice].tolist()
        for batch_slice in corpus.text_slices(texts, 10)
    ] == [[0, 1, 2], [3], [4, 5]]
    assert not list(corpus.text_slices(to_sliced_array([])))
