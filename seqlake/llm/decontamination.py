"""Detect benchmark items in documents, verbatim or with substituted numbers, names and units.

Both sides are split into sliding windows of literal tokens and of template tokens, which are joined
by hash. A size-capped Bloom filter drops nearly all non-matching document windows before the join.
Matches at the same relative offset form an alignment, which counts only if its slots are
consistent: each item value maps to a single document value, and distinct names stay distinct.

Stock phrases, which many items share but which are too short to be a leak, generate no candidate
document-item pairs. They are looked up only for pairs found through another window, which does
not reduce recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    make_valid_utf8,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from seqlake.llm import arrays, frames
from seqlake.llm.frames import ROW_KEY, materialize
from seqlake.llm.templates import LITERAL, NAME, NUMBER, UNIT, Tokens
from seqlake.operators.skew import with_group_aggregates

_WINDOW_SCHEMA = (
    "key_id long, key_hash long, doc_id long, window long, verbatim boolean, at long, length long,"
    " kinds array<tinyint>, values array<long>"
)
_WINDOW_KEY = ["window", "verbatim"]
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark items that have leaked into documents.

    An item has leaked if consistent alignments cover ``min_tokens`` or ``min_share`` of its tokens.
    Windows have ``window`` tokens, of which at least ``min_literals`` must be literals. A shorter
    item forms a single window, or is skipped as inconclusive if it is below ``min_item_tokens``. An
    alignment is consistent if ``min_consistency`` of its slots do not conflict with earlier ones.
    """

    window: int = 8
    min_literals: int = 4
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.85

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return a row per document key and leaked ``item_id``, with ``verbatim`` and ``coverage``.

        Matching ignores case, punctuation and whitespace. Null and empty texts on either side never
        match, and duplicate rows count once. IDs may be null or duplicated. Other columns are
        ignored.
        """
        pair_keys = [*ROW_KEY, "doc_id", "item", "verbatim"]
        alignments = self._consistent(self.matches(docs, benchmark), pair_keys)
        covered = alignments.groupBy(*pair_keys).agg(
            _collect_union("covered").alias("all")
        )
        num_tokens = size("all")
        item_length = col("item.length")
        leaked = covered.filter(self._is_leak(num_tokens))
        return leaked.groupBy(*ROW_KEY, "doc_id", col("item.id").alias("item_id")).agg(
            bool_or("verbatim").alias("verbatim"),
            F.max(num_tokens / item_length).alias("coverage"),
        )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the matching windows of document-item pairs that share a non-stock window."""
        items = _select_texts(
            benchmark.select(col("item_id").alias("doc_id"), "text").distinct()
        )
        item_index = self._index(
            materialize(items.mapInArrow(self._item_windows, _WINDOW_SCHEMA))
        )
        counts_by_width = dict(item_index.groupBy(size("kinds")).count().collect())
        bloom = _build_bloom_filter(item_index, sum(counts_by_width.values()))
        probe = partial(
            self._document_windows, widths=list(counts_by_width), bloom=bloom
        )
        doc_windows = materialize(
            _select_texts(docs)
            .mapInArrow(probe, _WINDOW_SCHEMA)
            .drop("length", "kinds")
        )

        seed_matches = frames.broadcast_or_salted_join(
            doc_windows, item_index.filter(~col("is_stock")), _WINDOW_KEY, ["key_hash"]
        )
        if (stock_windows := item_index.filter("is_stock")).isEmpty():
            return seed_matches
        candidate_pairs = seed_matches.select(*ROW_KEY, "item", "verbatim").distinct()
        stock_lookups = frames.broadcast_or_salted_join(
            candidate_pairs, stock_windows, ["item", "verbatim"], ["key_hash"]
        )
        return seed_matches.unionByName(
            stock_lookups.join(doc_windows, [*ROW_KEY, *_WINDOW_KEY])
        )

    def mark(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, the sorted ``item_ids`` and the maximum ``coverage`` to every row.

        Existing columns with those names are overwritten; all others are preserved.
        """
        doc_leaks = self.leaks(docs, benchmark).groupBy(*ROW_KEY)
        doc_leaks = doc_leaks.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
        )
        return frames.join_results(docs, materialize(doc_leaks)).withColumns(
            {
                "contaminated": col("coverage").isNotNull(),
                "item_ids": coalesce("item_ids", array()),
                "coverage": zeroifnull("coverage"),
            }
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no leaked item, unchanged."""
        leaked_keys = materialize(self.leaks(docs, benchmark).select(*ROW_KEY))
        return (
            frames.with_row_key(docs)
            .join(leaked_keys, ROW_KEY, "left_anti")
            .select("row.*")
        )

    def _is_leak(self, num_tokens: Column) -> Column:
        return (num_tokens >= self.min_tokens) | (
            num_tokens >= self.min_share * col("item.length")
        )

    def _index(self, windows: DataFrame) -> DataFrame:
        """Materialize the index of item windows.

        An item's most frequent windows are flagged as stock phrases as long as their combined span
        stays below the leak threshold.
        """
        item = struct(col("doc_id").alias("id"), "key_hash", "length").alias("item")
        item_cols = col("at").alias("item_at"), col("values").alias("item_values")
        index = windows.select(*_WINDOW_KEY, item, "kinds", *item_cols)
        with_counts = with_group_aggregates(index, "window", ["item"], uses=count("*"))
        by_freq = Window.partitionBy("item", "verbatim").orderBy(
            desc("uses"), "item_at"
        )
        span = (
            F.max("item_at").over(by_freq)
            - F.min("item_at").over(by_freq)
            + size("kinds")
        )
        # A window without placeholders counts twice for a single item: as literal and as template.
        is_stock = (col("uses") > 2) & ~self._is_leak(span)
        return materialize(
            with_counts.select(*index.columns, is_stock.alias("is_stock"))
        )

    def _consistent(self, matches: DataFrame, pair_keys: list[str]) -> DataFrame:
        """Return the alignments that meet ``min_consistency``, with ``covered`` item positions."""
        start = col("item_at")

        def build_token(kind: Column, idx: Column) -> Column:
            old = col("item_values")[idx].alias("old")
            new = col("values")[idx].alias("new")
            return struct((start + idx).alias("at"), kind.alias("kind"), old, new)

        def has_earlier_conflict(slot: Column) -> Column:
            def conflicts_with(other: Column) -> Column:
                same_in_item = other.old == slot.old
                same_in_doc = other.new == slot.new
                is_conflict = (same_in_item != same_in_doc) & (
                    same_in_item | (slot.kind == NAME)
                )
                return (other.at < slot.at) & is_conflict

            return exists("slots", conflicts_with)

        slots = F.filter(
            transform("kinds", build_token), lambda x: x.kind.isin(NUMBER, NAME, UNIT)
        )
        alignments = matches.groupBy(*pair_keys, col("at") - start).agg(
            _collect_union(sequence(start, start + size("kinds") - 1)).alias("covered"),
            _collect_union(slots).alias("slots"),
        )
        num_conflicts = size(F.filter("slots", has_earlier_conflict))
        return alignments.filter(
            num_conflicts <= (1 - self.min_consistency) * size("slots")
        )

    def _item_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch, verbatim, tokens in _iter_tokenizations(batches):
            lengths = np.diff(tokens.offsets)
            widths = np.minimum(lengths, self.window) * (
                lengths >= self.min_item_tokens
            )
            for width in np.unique(widths[widths > 0]).tolist():
                row_idx = np.flatnonzero(widths == width)
                starts = arrays.concat_ranges(
                    tokens.offsets[row_idx], lengths[row_idx] - width + 1
                )
                hashes = tokens.window_hashes(width)
                yield self._windows(batch, verbatim, tokens, hashes, starts, width)

    def _document_windows(
        self, batches: Iterator[pa.RecordBatch], widths: list[int], bloom: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch, verbatim, tokens in _iter_tokenizations(batches):
            for width in widths:
                hashes = tokens.window_hashes(width)
                yield self._windows(
                    batch,
                    verbatim,
                    tokens,
                    hashes,
                    _probe_bloom_filter(bloom, hashes),
                    width,
                )

    def _windows(
        self,
        batch: pa.RecordBatch,
        verbatim: bool,
        tokens: Tokens,
        hashes: np.ndarray,
        starts: np.ndarray,
        width: int,
    ) -> pa.RecordBatch:
        """Return the windows at ``starts`` that fit within one text and have enough literals."""
        row_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
        token_idx = starts[:, None] + np.arange(width)
        num_literals = (tokens.kinds[token_idx] == LITERAL).sum(axis=1)
        valid = (starts + width <= tokens.offsets[row_idx + 1]) & (
            num_literals >= self.min_literals
        )
        row_idx, starts, token_idx = (
            row_idx[valid],
            starts[valid],
            token_idx[valid].ravel(),
        )
        list_offsets = np.arange(len(starts) + 1) * width
        return pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in (*ROW_KEY, "doc_id")},
                "window": hashes[starts].view(np.int64),
                "verbatim": np.full(len(starts), verbatim),
                "at": starts - tokens.offsets[row_idx],
                "length": np.diff(tokens.offsets)[row_idx],
                "kinds": arrays.lists(
                    list_offsets, tokens.kinds[token_idx].view(np.int8)
                ),
                "values": arrays.lists(
                    list_offsets, tokens.values[token_idx].view(np.int64)
                ),
            }
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    text = make_valid_utf8("text").alias("text")
    return docs.select(*frames.row_key(), col("doc_id").cast("long"), text)


def _iter_tokenizations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool, Tokens]]:
    for batch in batches:
        for chunk in arrays.chunks(batch["text"]):
            tokens = Tokens.of(batch["text"][chunk])
            yield batch[chunk], True, tokens.literal()
            yield batch[chunk], False, tokens.template()


def _collect_union(array_col: Column | str) -> Column:
    """Aggregate small arrays into their union, whose size is bounded by one item's length."""
    return array_distinct(flatten(collect_set(array_col)))


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter in Spark, as bytes. Hitting the size cap only adds false positives."""
    num_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (num_windows + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = (
        shiftrightunsigned("window", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    cells = (
        windows.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, "<i8")
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    hashes = hashes.view(np.int64)
    for shift in _PROBE_SHIFTS:
        bit = hashes >> shift & 8 * len(bloom) - 1
        hits = np.flatnonzero(bloom[bit >> 3] >> (bit.astype(np.uint8) & 7) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices
