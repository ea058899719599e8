import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from seqlake.llm import queries
from seqlake.llm.packing import SequencePacker, best_fit_decreasing, read_packed
from seqlake.llm.tokenizer import Tokenizer
from seqlake.sources.folders import Folder
from tests.llm.support import documents, random_text
from tests.support import assert_same_rows, read_table, collect_sorted_rows


@pytest.fixture(scope="module")
def packer():
    return SequencePacker(Tokenizer.load(), length=64, pool_tokens=3000)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    edge_cases = [
        (None, "no id"),
        (1, None),
        (1, ""),
        *[(2, "ünï 😀\r\n<|endoftext|>\0")] * 2,
    ]
    return edge_cases + [
        (n, random_text(rng, rng.randint(1, 70))) for n in range(3, 150)
    ]


@given(st.integers(1, 40), st.lists(st.integers(0, 99), max_size=60))
def test_best_fit_decreasing_matches_linear_search(capacity, draws):
    lengths = np.array([draw % capacity + 1 for draw in draws], int)
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space.remove(min(candidates))
        free_space.append(min(candidates, default=capacity) - length)
    used_space = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
    assert sorted(capacity - used_space) == sorted(free_space)


def test_pack_unpack_round_trip(spark, packer, rows):
    rows = [
        *rows,
        (200, "x" * 300_000 + " " * 20_000),
        (201, random_text(random.Random(2), 30_000)),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["row", "input_ids"], lit(1))
    )
    assert_same_rows(
        packer.unpack(packer.pack(docs)), [(n, text or "") for n, text in rows]
    )


def test_packed_rows_have_segment_boundaries_position_resets_and_padding(
    spark, packer, rows
):
    end_id = packer.tokenizer.end_id
    packed = packer.pack(documents(spark, rows)).collect()
    for row in packed:
        ids = np.frombuffer(row.input_ids, "<u2")
        positions = np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == end_id).all() and not positions[
            row.n_tokens :
        ].any()
        for start, end in pairwise(row.cu_seqlens):
            assert positions[start:end].tolist() == list(range(end - start))
            assert ids[end - 1] == end_id or end - start == 64
    assert len({row.sequence_id for row in packed}) == len(packed)


def test_written_matrices_load_with_numpy_and_cannot_be_overwritten(
    spark, packer, rows, tmp_path
):
    docs = documents(spark, rows)
    folder = Folder(spark, str(tmp_path))
    manifest = packer.write(docs, folder).collect()
    assert len(manifest) > 3
    for entry in manifest:
        with np.load(tmp_path / entry.file) as shard:
            assert (
                shard["input_ids"].shape
                == shard["position_ids"].shape
                == (entry.sequences, 64)
            )
    # Simulate a truncated orphan file left by a failed task.
    (tmp_path / "pool-lost.npz").write_bytes(b"cut off")
    assert collect_sorted_rows(read_packed(folder)) == collect_sorted_rows(
        packer.pack(docs)
    )
    with pytest.raises(AnalysisException):
        packer.write(docs, folder)


def test_empty_input_returns_no_rows(spark, packer, tmp_path):
    folder = Folder(spark, str(tmp_path))
    assert packer.write(documents(spark, []), folder).collect() == []
    assert read_packed(folder).collect() == []


def test_pack_tokens_is_lossless_with_low_padding(spark, medium_dir):
    tokenizer, chunks = Tokenizer.load(), {}
    packed = queries.pack_tokens(spark, medium_dir).collect()
    for row in packed:
        ids = np.frombuffer(row.input_ids, "<u2").tolist()
        for doc_id, offset, bounds in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            chunks.setdefault(doc_id, {})[offset] = ids[slice(*bounds)]
    encoding = tokenizer.encoding()
    for doc in read_table(medium_dir, "documents"):
        ids = [
            token
            for _, chunk in sorted(chunks.pop(doc["doc_id"]).items())
            for token in chunk
        ]
        assert ids == [*encoding.encode_ordinary(doc["text"]), tokenizer.end_id]
    assert not chunks and np.mean([row.n_tokens for row in packed]) > 0.97 * 2048
