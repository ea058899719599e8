"""Scores documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the in-domain documents and the background model on all documents.
Both use the same vocabulary, order and smoothing. N-gram counts are never pruned, so they grow with
the corpus and are kept sharded: each chunk of documents looks up its distinct n-grams in the shards
and computes its losses from the returned counts. N-grams are shuffled as compressed blocks, one per
chunk and shard, so even a frequent n-gram costs only one entry per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    zeroifnull,
)

from seqlake.llm import arrays
from seqlake.llm.frames import materialize

_ID_BITS = 21
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# Estimate the distinct n-gram count by sampling one out of this many shards.
_PROBE_SHARDS = 1024
_CHUNK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, tokens binary,"
    " probe array<long>"
)
_BLOCK_SCHEMA = "shard int, chunk long, block binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double, score double,"
    " token_scores array<float>"
)


@dataclass(frozen=True)
class CrossEntropyScorer:
    """Scorer using word n-gram models of ``order`` 1 to 3, interpolated with the lower orders.

    The shared vocabulary contains words with a count of at least ``min_count`` and a relative
    frequency of at least ``min_share`` in the target, so its size is at most 1 / ``min_share``. All
    other words map to one unknown token. Each context gets ``smoothing`` pseudo-counts from the
    next lower order, and unigrams use add-one smoothing. ``shard_grams`` and ``chunk_bytes``
    control task size and don't affect results.
    """

    order: int = 2
    min_count: int = 2
    min_share: float = 5e-7
    smoothing: float = 500.0
    shard_grams: int = 1_500_000
    chunk_bytes: int = arrays.CHUNK_BYTES

    def __post_init__(self) -> None:
        vocab_fits = self.min_share * ((1 << _ID_BITS) - _FIRST_WORD) >= 1
        if not (1 <= self.order <= 3 and vocab_fits and self.smoothing > 0):
            raise ValueError(
                "order must be 1 to 3, min_share at least 5e-7 and smoothing positive"
            )

    def score(
        self, docs: DataFrame, in_target: Column, per_token: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, both losses in bits per token and ``score`` per row.

        The score is the mean per-token target loss minus background loss, so lower means closer to
        the target. ``per_token`` adds the individual differences as ``token_scores``. Text is
        lowercased, split on whitespace and terminated with an end marker, which is the only token
        of a null or blank text. Scoring is leave-one-out: a row's own counts are excluded from both
        models, but those of its duplicates are not. Background counts are scaled to the target's
        size, so all scores are 0 if the target is empty. A null ``in_target`` is treated as false.
        IDs may be null or duplicated; other columns are ignored.
        """
        texts_df = docs.select(
            col("doc_id").cast("long"),
            coalesce(in_target, lit(False)).alias("in_target"),
            make_valid_utf8("text").alias("text"),
        )
        vocabulary = self._vocabulary(texts_df.filter("in_target").select("text"))
        encoded_df = texts_df.mapInArrow(
            partial(self._encode, vocabulary=vocabulary), _CHUNK_SCHEMA
        )
        chunks_df = materialize(
            encoded_df.withColumn("chunk", monotonically_increasing_id())
        )
        models = self._models(chunks_df, len(vocabulary), per_token)

        def partition_by_shard(df: DataFrame) -> DataFrame:
            partitioned_df = df.repartitionById(models.shards, "shard")
            return partitioned_df.sortWithinPartitions("shard", "chunk")

        blocks_df = chunks_df.mapInArrow(models.count_chunks, _BLOCK_SCHEMA)
        counts_df = materialize(
            partition_by_shard(blocks_df).mapInArrow(models.merge_shards, _BLOCK_SCHEMA)
        )
        lookup_input_df = chunks_df.mapInArrow(models.ask, _BLOCK_SCHEMA).union(
            counts_df
        )
        chunk_counts_df = materialize(
            partition_by_shard(lookup_input_df).mapInArrow(
                _look_up_counts, _BLOCK_SCHEMA
            )
        )
        cogrouped = chunks_df.groupBy("chunk").cogroup(chunk_counts_df.groupBy("chunk"))
        scores_df = cogrouped.applyInArrow(
            lambda rows, counts: models.score_chunk(rows, counts), _SCORE_SCHEMA
        )
        return scores_df if per_token else scores_df.drop("token_scores")

    def _vocabulary(self, target_df: DataFrame) -> np.ndarray:
        """Return the shared vocabulary as sorted word hashes."""
        partial_counts_df = target_df.mapInArrow(
            self._count_words, "word long, uses long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        total_words = counts_df.agg(F.sum("uses")).first()[0] or 0
        frequent_df = counts_df.filter(
            col("uses") >= max(self.min_count, self.min_share * total_words)
        )
        return np.sort(frequent_df.select("word").toArrow()["word"].to_numpy())

    def _models(
        self, chunks_df: DataFrame, vocab_size: int, per_token: bool
    ) -> _NgramModels:
        doc_stats_df = chunks_df.select(inline(arrays_zip("in_target", "lengths")))
        weights = col("in_target").cast("long"), lit(1)
        sums = (
            F.sum(size * weight)
            for size in (lit(1), col("lengths"))
            for weight in weights
        )
        doc_counts, token_counts = np.reshape(
            doc_stats_df.agg(*map(zeroifnull, sums)).first(), (2, 2)
        )
        shuffle_partitions = int(
            chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sampled_ngram_count = (
            chunks_df.select(explode("probe"))
            .agg(approx_count_distinct("col"))
            .first()[0]
        )
        num_shards = max(
            math.ceil(sampled_ngram_count * _PROBE_SHARDS / self.shard_grams),
            shuffle_partitions,
        )
        return _NgramModels(
            self, num_shards, vocab_size + 2, doc_counts, token_counts, per_token
        )

    def _count_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, words, hashes in self._split(batches):
            yield pa.record_batch({"word": hashes, "uses": np.bincount(words.ids)})

    def _encode(
        self, batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        padded_vocab = np.append(vocabulary, 0)
        for rows, words, hashes in self._split(batches):
            vocab_idx = np.searchsorted(vocabulary, hashes)
            token_ids = np.where(
                padded_vocab[vocab_idx] == hashes, vocab_idx + _FIRST_WORD, _UNKNOWN
            )
            tokens = np.insert(token_ids[words.ids], words.offsets[1:], _BOUNDARY)
            lengths = np.diff(words.offsets) + 1
            ngrams = _pack_ngrams(
                tokens, arrays.lengths_to_offsets(lengths), self.order
            )
            to_single_row = partial(arrays.lists, np.array([0, len(rows)]))
            yield pa.record_batch(
                {
                    "doc_ids": to_single_row(rows["doc_id"]),
                    "in_target": to_single_row(rows["in_target"]),
                    "lengths": to_single_row(lengths),
                    "tokens": [_compress(tokens)],
                    "probe": [
                        np.unique(ngrams[_assign_shards(ngrams, _PROBE_SHARDS) == 0])
                    ],
                }
            )

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk_slice in arrays.chunks(batch["text"], self.chunk_bytes):
                words = arrays.EncodedWords.of(batch["text"][chunk_slice])
                hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))
                yield batch[chunk_slice], words, hashes.view(np.int64)


class _Chunk:
    """A batch of documents with its distinct n-grams, indexed by n-gram order and ending token."""

    def __init__(
        self, rows: pa.RecordBatch | pa.Table, row_idx: int, order: int, num_shards: int
    ):
        self.number = rows["chunk"][row_idx].as_py()
        self.doc_ids = rows["doc_ids"][row_idx].values
        self.lengths = np.array(rows["lengths"][row_idx].values)
        self.in_target = np.repeat(
            np.array(rows["in_target"][row_idx].values), self.lengths
        )
        self.offsets = arrays.lengths_to_offsets(self.lengths)
        ngrams = _pack_ngrams(_decompress(rows["tokens"][row_idx]), self.offsets, order)
        self.grams, inverse = np.unique(ngrams, return_inverse=True)
        self.gram_at = inverse.reshape(order, -1)

        shard_ids = _assign_shards(self.grams, num_shards)
        self.by_shard = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        self.shard = shard_ids[self.by_shard].astype(np.int32)

    def blocks(self, *counts: np.ndarray) -> pa.RecordBatch:
        """Encode the n-grams and their ``counts`` as one block per shard."""
        shard_offsets = arrays.find_run_offsets(self.shard)
        indices_by_shard = (
            self.by_shard[start:end] for start, end in pairwise(shard_offsets)
        )
        blocks = [
            _encode_block(self.grams[idx], *(column[idx] for column in counts))
            for idx in indices_by_shard
        ]
        return _build_shard_batch(self.shard[shard_offsets[:-1]], self.number, blocks)


@dataclass(frozen=True)
class _NgramModels:
    """Executor-side steps. ``documents`` and ``tokens`` hold the target and background totals."""

    settings: CrossEntropyScorer
    shards: int
    symbols: int
    documents: np.ndarray
    tokens: np.ndarray
    per_token: bool

    def count_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in self._chunks(batches):
            indices_by_model = (
                chunk.gram_at.compress(chunk.in_target, axis=1),
                chunk.gram_at,
            )
            yield chunk.blocks(
                *(
                    np.bincount(idx.ravel(), None, len(chunk.grams))
                    for idx in indices_by_model
                )
            )

    def merge_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum each shard's blocks incrementally so memory scales with its distinct n-grams."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["block"])
        )
        for shard_id, blocks in groupby(rows, itemgetter(0)):
            buffer, num_pending = [], 0
            for _, block in blocks:
                buffer.append(_decode_block(block, 3))
                num_pending += buffer[-1].shape[1]
                if num_pending >= self.settings.shard_grams // 4:
                    buffer, num_pending = [_merge_counts(buffer)], 0
            yield _build_shard_batch(
                [shard_id], None, [_encode_block(*_merge_counts(buffer))]
            )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (chunk.blocks() for chunk in self._chunks(batches))

    def score_chunk(self, rows: pa.Table, chunk_counts: pa.Table) -> pa.Table:
        chunk = _Chunk(rows, 0, self.settings.order, self.shards)
        counts = np.empty((2, len(chunk.grams)))
        sorted_blocks = chunk_counts.sort_by("shard")["block"]
        counts[:, chunk.by_shard] = np.hstack(
            [_decompress(block).reshape(2, -1) for block in sorted_blocks]
        )
        doc_idx = arrays.offsets_to_parent_indices(chunk.offsets)
        in_doc_counts = [
            _occurrence_counts(doc_idx * len(chunk.grams) + ngram_idx)
            for ngram_idx in chunk.gram_at
        ]
        target_losses = self._losses(
            0, chunk, counts[0], in_doc_counts, chunk.in_target
        )
        background_losses = self._losses(
            1, chunk, counts[1], in_doc_counts, np.ones_like(chunk.in_target)
        )

        def average_by_doc(losses: np.ndarray) -> np.ndarray:
            return np.add.reduceat(losses, chunk.offsets[:-1]) / chunk.lengths

        token_scores = arrays.lists(
            chunk.offsets, (target_losses - background_losses).astype(np.float32)
        )
        return pa.table(
            {
                "doc_id": chunk.doc_ids,
                "n_tokens": chunk.lengths,
                "target_loss": average_by_doc(target_losses),
                "background_loss": average_by_doc(background_losses),
                "score": average_by_doc(target_losses - background_losses),
                "token_scores": pc.if_else(self.per_token, token_scores, None),
            }
        )

    def _losses(
        self,
        model_idx: int,
        chunk: _Chunk,
        counts: np.ndarray,
        in_doc_counts: list,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return each token's loss in bits under one model, excluding its own document's counts."""
        scale = self.tokens[0] / max(self.tokens[model_idx], 1)
        doc_starts = chunk.offsets[:-1]
        context_counts = (
            self.tokens[model_idx] - np.repeat(chunk.lengths, chunk.lengths) * in_model
        )
        probability = 1 / self.symbols
        prior_weight = self.symbols
        for ngram_idx, in_doc_count in zip(chunk.gram_at, in_doc_counts, strict=True):
            ngram_counts = counts[ngram_idx] - in_doc_count * in_model
            probability = (scale * ngram_counts + prior_weight * probability) / (
                scale * context_counts + prior_weight
            )
            context_counts = np.roll(ngram_counts, 1)
            prior_weight = self.settings.smoothing
            context_counts[doc_starts] = (
                self.documents[model_idx] - in_model[doc_starts]
            )
        return -np.log2(probability)

    def _chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield _Chunk(batch, row_idx, self.settings.order, self.shards)


def _pack_ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Bit-pack the n-gram ending at each token into an integer, concatenating orders from 1 up."""
    keys, start_context = [tokens], _BOUNDARY
    while len(keys) < order:
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = start_context
        keys.append(context << _ID_BITS | tokens)
        start_context = start_context << _ID_BITS | _BOUNDARY
    return np.concatenate(keys)


def _assign_shards(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    return (ngrams.view(np.uint64) * arrays.HASH_MULTIPLIER >> 32) * num_shards >> 32


def _build_shard_batch(
    shard_ids: Sequence[int], chunk_id: int | None, blocks: list[bytes]
) -> pa.RecordBatch:
    chunk_ids = pa.array([chunk_id] * len(blocks), pa.int64())
    return pa.record_batch(
        {"shard": pa.array(shard_ids, "int32"), "chunk": chunk_ids, "block": blocks}
    )


def _look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up requested n-grams. Each shard's counts (null ``chunk``) must precede its requests."""
    for batch in batches:
        result_blocks = []
        for chunk_id, block in zip(batch["chunk"], batch["block"], strict=True):
            if not chunk_id.is_valid:
                count_table = _decode_block(block, 3)
                continue
            indices = np.searchsorted(count_table[0], _decode_block(block, 1)[0])
            result_blocks.append(_compress(count_table[1:].take(indices, axis=1)))
        request_keys = batch.drop_columns("block").drop_null()
        yield request_keys.append_column("block", pa.array(result_blocks, pa.binary()))


def _merge_counts(tables: list[np.ndarray]) -> np.ndarray:
    table = np.hstack(tables)
    table = table.take(np.argsort(table[0], kind="stable"), axis=1)
    starts = arrays.find_run_offsets(table[0])[:-1]
    return np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _encode_block(ngrams: np.ndarray, *counts: np.ndarray) -> bytes:
    """Delta-encode sorted n-grams and compress them together with their count columns."""
    return _compress(np.stack([np.diff(ngrams, prepend=0), *counts]))


def _decode_block(block: pa.Scalar, num_columns: int) -> np.ndarray:
    table = _decompress(block).reshape(num_columns, -1)
    table[0] = table[0].cumsum()
    return table


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle integers (high bytes are mostly zero), compress them and prefix their count."""
    byte_planes = values.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes()
    return values.size.to_bytes(4, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decompress(block: pa.Scalar) -> np.ndarray:
    data = block.as_buffer()
    byte_planes = pa.decompress(
        data[4:], 8 * int.from_bytes(data[:4], "little"), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    )
