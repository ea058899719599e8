import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from seqlake.llm import arrays
from seqlake.llm.frames import bounded_sample
from tests.llm.support import split_words
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.none() | st.text("ab é\t\n\v\f\r\x1c ", max_size=12))


@given(TEXTS, st.integers(1, 30))
def test_chunking_preserves_all_words(texts, chunk_bytes):
    column, actual = pa.array(texts, pa.string()), []
    for chunk in arrays.chunks(column, chunk_bytes):
        words = arrays.EncodedWords.of(column[chunk])
        actual += arrays.lists(
            words.offsets, words.vocabulary.take(words.ids)
        ).to_pylist()
    assert actual == [split_words(text) for text in texts]


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, target_rows):
    batches = pa.table({"key": np.array(keys, int)}).to_batches(batch_rows)
    key_batches = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(key_batches, []) == keys
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))


def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    def collect_sample(num_rows, num_partitions):
        df = spark.range(num_rows, numPartitions=num_partitions)
        return collect_sorted_rows(bounded_sample(df, 100, xxhash64("id")))

    assert collect_sample(5000, 2) == collect_sample(5000, 7)
    assert [len(collect_sample(num_rows, 3)) for num_rows in (0, 60, 5000)] == [
        0,
        60,
        100,
    ]
