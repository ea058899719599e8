"""Exact substring deduplication with a compressed FM-index per shard.

Searching every document in every shard would be quadratic, so the data is sharded by content. The
*anchor* of a window is the minimum hash of its word n-grams (Schleimer, Wilkerson and Aiken,
2003), and consecutive windows with the same anchor form a *passage*. Identical windows share an
anchor, so a passage is searched only in its anchor's shard, and skipped if that anchor is unique.

Each shard indexes its passages, streams them through the index and reports where their matching
statistics reach the window length. Identical passages are deduplicated before sharding. Hot anchors
with too many distinct passages, such as those in boilerplate, are resharded by full-window hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    xxhash64,
)

from seqlake.llm import arrays
from seqlake.llm.fm_index import FmIndex
from seqlake.llm.frames import (
    ROW_KEY,
    annotate,
    broadcast_or_salted_join,
    materialize,
    row_key,
    join_results,
)
from seqlake.operators.skew import salted_join

_OCCURRENCE_SCHEMA = (
    "key_id long, key_hash long, copied boolean, anchor long, start long"
)
_CLEANED_SCHEMA = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept string"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word covered by a ``window``-word sequence that occurs more than once.

    The other parameters affect only performance: ``anchor_words`` is the n-gram size for anchors,
    ``anchor_passages`` is the number of distinct passages above which an anchor is resharded, and
    ``shard_passages`` is the target number of passages per shard.
    """

    window: int = 35
    anchor_words: int = 8
    anchor_passages: int = 1024
    shard_passages: int = 12_000

    def __post_init__(self) -> None:
        if (
            min(
                self.window,
                self.anchor_words,
                self.anchor_passages,
                self.shard_passages,
            )
            < 1
        ):
            raise ValueError("window, anchor and shard sizes must be positive")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_removed``, the ``removed`` word ranges and the ``kept`` text.

        Text is split on ASCII whitespace, and the remaining words are joined by single spaces. All
        occurrences are removed, including repeats within a document. A null text has no words, and
        a text shorter than the window loses none. Duplicate rows count as separate documents that
        match each other. ``doc_id`` may be null or non-unique. Input columns are preserved unless
        they share a name with an output column.
        """
        texts = docs.select(*row_key(), lit(False).alias("copied"), "text")
        with_spans = join_results(docs, materialize(self._repeats(texts)))
        return annotate(
            with_spans, _remove_word_ranges, _CLEANED_SCHEMA, "text", "removed"
        )

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the ``removed`` word ranges, which may overlap, for each text with repeats."""
        passages = materialize(
            self._candidates(texts).withColumn("passage", xxhash64("text"))
        )
        occurrences = passages.select("anchor", "passage", *ROW_KEY, "start")
        matches = salted_join(
            occurrences,
            self._search(passages),
            ["anchor", "passage"],
            ["key_hash", "start"],
        )
        spans = matches.select(*ROW_KEY, "start", explode("removed").alias("span"))
        doc_bounds = (
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        )
        return spans.groupBy(*ROW_KEY).agg(
            collect_set(struct(*doc_bounds)).alias("removed")
        )

    def _candidates(self, texts: DataFrame) -> DataFrame:
        """Return the passages whose anchor occurs more than once.

        Aggregating a unique anchor also yields its position, which avoids a join on hot anchors.
        """
        occurrences = texts.mapInArrow(self._emit_anchors, _OCCURRENCE_SCHEMA)
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.sum(1 + col("copied").cast("int")).alias("uses"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "start")),
        )
        singletons = anchor_counts.filter(col("uses") == 1).groupBy(*ROW_KEY)
        joined = texts.join(
            singletons.agg(collect_list("start").alias("lonely")), ROW_KEY, "left"
        )
        return joined.mapInArrow(
            self._emit_passages, f"{_OCCURRENCE_SCHEMA}, text string"
        )

    def _search(self, passages: DataFrame) -> DataFrame:
        """Return the ``removed`` word ranges for each distinct passage with repeats."""
        if self.anchor_words >= self.window:
            return self._search_shards(passages)
        sizes = passages.groupBy("anchor").agg(count_distinct("passage").alias("size"))
        hot_anchors = materialize(
            sizes.filter(col("size") > self.anchor_passages).select("anchor")
        )
        if hot_anchors.isEmpty():
            return self._search_shards(passages)
        regular_passages, hot_passages = (
            broadcast_or_salted_join(
                passages, hot_anchors, ["anchor"], ["key_hash", "start"], how
            )
            for how in ("left_anti", "left_semi")
        )
        hot_texts = materialize(
            _deduplicate_passages(hot_passages).toDF(*ROW_KEY, "text", "copied")
        )
        hot_matches = replace(self, anchor_words=self.window)._repeats(hot_texts)
        return self._search_shards(regular_passages).union(hot_matches)

    def _search_shards(self, passages: DataFrame) -> DataFrame:
        partitioned = (
            _deduplicate_passages(passages)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        schema = "anchor long, passage long, removed array<struct<start:long,end:long>>"
        return partitioned.mapInArrow(self._emit_matches, schema)

    def _emit_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunks(batch["text"]):
                text_idx, anchor, start, _ = self._passages(
                    arrays.EncodedWords.of(batch["text"][chunk])
                )
                yield _build_occurrence_batch(batch[chunk], text_idx, anchor, start)

    def _emit_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunks(batch["text"]):
                words = arrays.EncodedWords.of(batch["text"][chunk])
                singletons = batch["lonely"][chunk]
                is_singleton = np.zeros(len(words.ids), bool)
                singleton_text_idx = singletons.value_parent_indices().to_numpy()
                is_singleton[
                    words.offsets[singleton_text_idx] + singletons.flatten().to_numpy()
                ] = True
                text_idx, anchor, start, length = self._passages(words)
                flat_start = words.offsets[text_idx] + start
                candidates = np.flatnonzero(~is_singleton[flat_start])
                for offset in range(0, len(candidates), self.shard_passages):
                    idx = candidates[offset : offset + self.shard_passages]
                    word_ids = words.ids[
                        arrays.concat_ranges(flat_start[idx], length[idx])
                    ]
                    text = _join_words(words.vocabulary.take(word_ids), length[idx])
                    occurrences = _build_occurrence_batch(
                        batch[chunk], text_idx[idx], anchor[idx], start[idx]
                    )
                    yield occurrences.append_column("text", text)

    def _passages(self, words: arrays.EncodedWords) -> tuple[np.ndarray, ...]:
        """Return the text index, anchor, start position and word count of each passage."""
        ngram_size = min(self.anchor_words, self.window)
        ngram_hashes = arrays.window_hashes(
            arrays.hash_strings(words.vocabulary)[words.ids], ngram_size
        )
        window_counts = np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        flat_start = arrays.concat_ranges(words.offsets[:-1], window_counts)
        anchor = _sliding_minimum(ngram_hashes, self.window - ngram_size + 1)[
            flat_start
        ]
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        # A passage also ends when its anchor leaves the window, so it has no duplicate windows.
        anchor_expires = ngram_hashes[flat_start] == anchor
        run_offsets = arrays.find_run_offsets(
            text_idx, anchor, anchor_expires.cumsum() - anchor_expires
        )
        text_idx, anchor, flat_start = (
            column[run_offsets[:-1]] for column in (text_idx, anchor, flat_start)
        )
        length = np.diff(run_offsets) + self.window - 1
        return (
            text_idx,
            anchor.view(np.int64),
            flat_start - words.offsets[text_idx],
            length,
        )

    def _emit_matches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_key(batches, "anchor", self.shard_passages):
            words = arrays.EncodedWords.of(shard["text"])
            index = FmIndex(words.ids, words.offsets, np.asarray(shard["copied"]))
            match_len = index.matching_statistics(words.ids, words.offsets)
            flat_start = np.flatnonzero(
                (match_len >= self.window) & (np.diff(match_len, prepend=0) >= 0)
            )
            passage_idx = np.searchsorted(words.offsets, flat_start, "right") - 1
            start = flat_start - words.offsets[passage_idx]
            offsets = arrays.find_run_offsets(passage_idx)
            matched = shard.select(["anchor", "passage"]).take(
                passage_idx[offsets[:-1]]
            )
            yield matched.append_column(
                "removed",
                _build_span_lists(offsets, start, start + match_len[flat_start]),
            )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    has_duplicates = (count("*") > 1) | bool_or("copied")
    return passages.groupBy("anchor", "passage", "text").agg(
        has_duplicates.alias("copied")
    )


def _remove_word_ranges(texts: pa.Array, removed: pa.ListArray) -> tuple:
    """Drop the words in the ``removed`` ranges from each text, and merge those ranges."""
    words, offsets = arrays.split_words(texts)
    base = offsets[removed.value_parent_indices().to_numpy()]
    n_starts, n_ends = (
        np.bincount(base + bounds.to_numpy(), minlength=len(words) + 1)
        for bounds in removed.flatten().flatten()
    )
    is_removed = (n_starts - n_ends).cumsum()[:-1] > 0
    text_idx = arrays.offsets_to_parent_indices(offsets)
    run_offsets = arrays.find_run_offsets(text_idx, is_removed)
    start, end = (
        bounds[is_removed[run_offsets[:-1]]]
        for bounds in (run_offsets[:-1], run_offsets[1:])
    )
    base = offsets[text_idx[start]]
    merged = _build_span_lists(
        np.searchsorted(start, offsets), start - base, end - base
    )
    n_words = np.diff(offsets)
    n_removed = np.diff(arrays.lengths_to_offsets(is_removed)[offsets])
    return (
        n_words,
        n_removed,
        merged,
        _join_words(words.filter(~is_removed), n_words - n_removed),
    )


def _build_occurrence_batch(
    texts: pa.RecordBatch, text_idx: np.ndarray, anchor: np.ndarray, start: np.ndarray
) -> pa.RecordBatch:
    keys = texts.select([*ROW_KEY, "copied"]).take(text_idx)
    return keys.append_column("anchor", pa.array(anchor)).append_column(
        "start", pa.array(start)
    )


def _build_span_lists(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    return arrays.lists(
        offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    word_lists = arrays.lists(arrays.lengths_to_offsets(counts), words)
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
