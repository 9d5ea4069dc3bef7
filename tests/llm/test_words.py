"""The array helpers that tasks use, against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from estatebook.llm.jaccard.shingles import compute_shingle_sets
from estatebook.llm.words import ALPHANUMERICS, HashedWords, chunk_by_length
from tests.llm.support import alphanumeric_words, blank_separated_words

TEXTS = st.lists(
    st.none() | st.text("aA \t\n\x00\x1f.é\xa0É📈1", max_size=60), max_size=6
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_words_have_equal_hashes_only_if_they_are_equal(texts):
    words = HashedWords(pa.array(texts, pa.string()), ALPHANUMERICS)
    expected = [[match[0] for match in alphanumeric_words(text)] for text in texts]
    assert words.counts.tolist() == [len(one) for one in expected]
    assert_one_to_one(sum(expected, []), words.hashes.tolist())


def test_long_words_differ_by_every_byte_and_by_the_order_of_their_parts():
    spelled = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    spelled += [
        "a" * before + "b" + "a" * after for before in range(20) for after in range(20)
    ]
    assert_one_to_one(
        spelled, HashedWords(pa.array(spelled), ALPHANUMERICS).hashes.tolist()
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_sets_of_shingles_overlap_as_their_words_do(texts, width):
    keys, owners = compute_shingle_sets(pa.array(texts, pa.string()), width)
    found = [set(keys[owners == number].tolist()) for number in range(len(texts))]
    expected = [
        {tuple(words[at : at + width]) for at in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in map(blank_separated_words, texts)
    ]
    assert [len(one & other) for one in found for other in found] == [
        len(one & other) for one in expected for other in expected
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 30)))
def test_runs_cover_everything_and_exceed_their_size_by_one_element_at_most(lengths):
    runs = [lengths[run] for run in chunk_by_length(np.array(lengths, int), 10)]
    assert sum(runs, []) == lengths
    assert all(sum(run[:-1]) < 10 for run in runs)
