from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonvar.llm.tallies import pack_records, count_hash_slots, unpack_records
from seasonvar.llm.words import hash_words

RECORD_DTYPE = np.dtype([("bucket", "i8"), ("value", "i4")])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-(2**31), 2**31 - 1))))
def test_records_round_trip_through_one_row_per_bucket(values):
    records = np.array(values, RECORD_DTYPE)
    packed = pack_records(records, records["bucket"])
    assert packed["bucket"].to_pylist() == sorted({bucket for bucket, _ in values})
    assert unpack_records(packed, RECORD_DTYPE).tolist() == sorted(
        values, key=lambda record: record[0]
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aab\x00é \x1f \t\n\r\x0b\x0c", max_size=30) | st.just("ab" * 20))
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        "aaaaaaaa" + "b" * 8 + "c" * 8,
        "aaaaaaaa" + "c" * 8 + "b" * 8,
        "a a\x00",
    ]
    hashes, offsets = hash_words(pa.array(texts, pa.string()), 50)
    words_per_text = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    pairs = set(
        zip(hashes.tolist(), (word for words in words_per_text for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_hash_slot_counts_are_summed_across_partitions(spark):
    numbers_df = spark.range(0, 1000, 1, 7)
    counts = count_hash_slots(
        numbers_df, lambda batch: [(batch["id"].to_numpy() ** 2, 3)], 9
    )
    assert (
        counts.tolist()
        == (3 * np.bincount(np.arange(1000) ** 2 % 512, minlength=512)).tolist()
    )
