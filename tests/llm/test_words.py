"""Test the vectorized tokenizer against a regex, and word hashes against string equality."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.kernels.words import Words, fold_case
from tests.llm.corpora import ascii_lower, tokenize_text

TEXT_FRAGMENTS = [
    "a",
    "B",
    "b",
    "é",
    "É",
    "\0",
    "longish-",
    " ",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_text(text)]
    assert words.counts.tolist() == [len(tokenize_text(text)) for text in texts]
    assert words.content.tobytes().decode() == "".join(f"{word} " for word in expected)
    hashes = words.hashes.tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashes, offsets = Words.of(fold_case(pa.array(texts, pa.string()))).shingle_sets(
        width
    )
    actual = [
        set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, offsets[1:])[:-1]
    ]
    expected = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize_text(ascii_lower(text)) for text in texts)
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_chunk_order():
    chunk_a, chunk_b = "a" * 8, "b" * 8
    words = Words.of(
        pa.array(
            [
                f"{chunk_a}{chunk_a}{chunk_b}{chunk_a} {chunk_a}{chunk_b}{chunk_a}{chunk_a}"
            ]
        )
    )
    assert words.hashes[0] != words.hashes[1]
