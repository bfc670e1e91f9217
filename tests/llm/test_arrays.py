"""Tests for executor-side helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzzgauge.llm.arrays import pack, segment_sums, slice_by_size, unpack
from buzzgauge.llm.columns import bucketize
from buzzgauge.llm.words import TokenizedTexts
from tests.comparing import rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64)), np.uint64).tolist() == numbers


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-9, 9))))
def test_segment_sums_match_reference_including_empty_segments(segments):
    values = np.array([value for segment in segments for value in segment], int)
    assert segment_sums(
        values, np.array([len(segment) for segment in segments], int)
    ).tolist() == [sum(segment) for segment in segments]


@settings(deadline=None)
@given(st.lists(st.integers(0, 20)))
def test_slice_by_size_covers_input_within_size_limit(sizes):
    chunks = [sizes[span] for span in slice_by_size(np.array(sizes, int), 10)]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(len(chunk) == 1 or sum(chunk) <= 10 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.text("ab,é \t\n\x0b\x0c\r\x1c\x85 ")))
def test_tokenization_applies_replacements_and_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()), [(",", " ")])
    expected = [re.findall(r"[^,\x20\x09-\x0D]+", text) for text in texts]
    assert tokenized.lengths.tolist() == [len(words) for words in expected]
    assert tokenized.vocabulary.take(tokenized.codes).to_pylist() == [
        word for words in expected for word in words
    ]


def test_bucketize_counts_bounds_less_than_or_equal_to_value(spark):
    bounds = [1, 2, 2, 5, 7]
    actual = rows(spark.range(9).select("id", bucketize(F.col("id"), bounds)))
    assert actual == [
        (value, sum(bound <= value for bound in bounds)) for value in range(9)
    ]
