"""Language identification for texts that may switch between languages.

A word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding with a language-switch penalty then assigns a label to every word, segmenting the
text into monolingual spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from seqlake.llm import arrays
from seqlake.llm.frames import annotate

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BUCKETS = 1 << 17

# Unicode code point ranges per script. All other letters share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_FEATURES = GRAM_BUCKETS + len(SCRIPT_RANGES) + 1
_UNSEEN_PROBABILITY = 1e-7
# Cap the per-word penalty for a candidate language so that a single word can't force a switch.
_MAX_WORD_PENALTY = 8.0
_WRONG_SCRIPT_PENALTY = 1e4
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and scripts per language, by descending training data volume."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, min_script_share: float = 0.02
    ) -> LanguageModel:
        """Train on the ``text`` of all rows with a non-null ``lang``.

        A language is assigned the scripts that cover at least ``min_script_share`` of its letters.
        Model size is fixed per language; more than `MAX_LANGUAGES` languages raise ``ValueError``.
        """
        train_df = labelled_df.select("lang", make_valid_utf8("text").alias("text"))
        train_df = train_df.filter(col("lang").isNotNull())
        languages = sorted(
            row.lang
            for row in train_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        partial_counts_df = train_df.mapInArrow(
            _count_features, "lang string, feature long, n double"
        )
        totals = (
            partial_counts_df.groupBy("lang", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        languages = languages or [UNDETERMINED]
        counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
        lang_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[lang_idx, totals["feature"].to_numpy()] = totals["n"].to_numpy()
        sort_order = np.argsort(-counts.sum(axis=1), kind="stable")
        ngram_counts, script_counts = np.split(
            counts[sort_order], [GRAM_BUCKETS], axis=1
        )
        letter_counts = script_counts.sum(axis=1, keepdims=True).clip(1)
        return cls(
            tuple(languages[i] for i in sort_order),
            np.log(ngram_counts / letter_counts + _UNSEEN_PROBABILITY),
            script_counts / letter_counts >= min_script_share,
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` and monolingual word ``spans``.

        The score is the fraction of the text's letters in spans of that language, with each span
        weighted by its confidence. Ties resolve to the language with the most training data. Text
        entirely in unknown scripts also gets that language, with score 0. Null text or text without
        letters gets ``und``, score 0 and no spans. A model fitted on no data always predicts
        ``und``. Rows are scored independently. Input columns are preserved unless they share a name
        with an output column.
        """
        kernel = partial(self._label, switch_penalty=switch_penalty)
        # A chunk holds a score per word and language, so shrink it as the language count grows.
        chunk_bytes = 4 * arrays.CHUNK_BYTES // max(len(self.languages), 4)
        return annotate(
            docs, kernel, _PREDICTION_SCHEMA, "text", chunk_bytes=chunk_bytes
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Return the unmodified rows with an identified language scoring at least ``min_score``."""
        predictions_df = self.identify(docs.select(struct("*").alias("doc"), "text"))
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return predictions_df.filter(is_identified).select("doc.*")

    def _label(self, texts: pa.Array, switch_penalty: float) -> tuple:
        words = arrays.EncodedWords.of(texts)
        scores, letter_counts, is_known = self._score_words(words.vocabulary)
        labels = viterbi_decode(scores, words.ids, words.offsets, switch_penalty)

        doc_idx = arrays.offsets_to_parent_indices(words.offsets)
        span_offsets = arrays.find_run_offsets(doc_idx, labels)
        doc_idx, span_labels = doc_idx[span_offsets[:-1]], labels[span_offsets[:-1]]

        def sum_by_span(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                word_values[words.ids], span_offsets[:-1], dtype=float
            )

        span_scores = np.stack([sum_by_span(lang_scores) for lang_scores in scores])
        exp_scores = np.exp(span_scores - span_scores.max(axis=0))
        confidence = exp_scores[
            span_labels, np.arange(len(span_labels))
        ] / exp_scores.sum(axis=0)
        weighted_letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_letters,
            (doc_idx, span_labels),
            confidence * sum_by_span(letter_counts * is_known),
        )
        total_letters = np.bincount(doc_idx, sum_by_span(letter_counts), len(texts))

        languages = pa.array(self.languages)
        has_letters = total_letters[doc_idx] > 0
        span_bounds = [
            (bound - words.offsets[doc_idx])[has_letters]
            for bound in (span_offsets[:-1], span_offsets[1:])
        ]
        spans = pa.StructArray.from_arrays(
            [languages.take(span_labels[has_letters]), *span_bounds],
            ["lang", "start", "end"],
        )
        return (
            pc.if_else(
                total_letters > 0,
                languages.take(weighted_letters.argmax(axis=1)),
                UNDETERMINED,
            ),
            (weighted_letters.max(axis=1) / total_letters.clip(1)).clip(0, 1),
            arrays.lists(
                np.searchsorted(doc_idx[has_letters], np.arange(len(texts) + 1)), spans
            ),
        )

    def _score_words(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's per-language scores, letter count and whether its script is known."""
        word_idx, script_ids, ngrams = _extract_char_features(vocabulary)
        word_starts = arrays.find_run_offsets(word_idx)[:-1]
        is_candidate = np.zeros((len(self.languages), len(vocabulary)), bool)
        is_candidate[:, word_idx[word_starts]] = self.scripts[
            :, script_ids[word_starts]
        ]
        scores = np.zeros(is_candidate.shape, np.float32)
        for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
            letter_scores = self.gram_scores[lang_idx].take(ngrams).mean(axis=0)
            scores[lang_idx] = np.bincount(word_idx, letter_scores, len(vocabulary))
        is_known = is_candidate.any(axis=0)
        best_scores = np.where(is_candidate, scores, -np.inf).max(axis=0)
        fallback_scores = np.where(is_known, -_WRONG_SCRIPT_PENALTY, 0).astype(
            np.float32
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores - best_scores, -_MAX_WORD_PENALTY),
            fallback_scores,
        )
        return scores, np.bincount(word_idx, minlength=len(vocabulary)), is_known


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi path of each text, given emission scores ``scores[label, word_id]``.

    Words are packed by position, longest text first, so each step is vectorized across all texts.
    """
    lengths = np.diff(offsets)
    word_positions = arrays.concat_ranges(0, lengths)
    step_offsets = arrays.lengths_to_offsets(np.bincount(word_positions))
    packed_idx = step_offsets[word_positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    packed_word_ids = np.empty_like(word_ids)
    packed_word_ids[packed_idx] = word_ids

    def iter_step_slices(positions: Iterable[int]) -> Iterator[tuple[slice, slice]]:
        for position in positions:
            prev_start, start, end = step_offsets[position - 1 : position + 2].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    forward_positions = range(1, len(step_offsets) - 1)
    path_scores = scores.take(packed_word_ids, axis=1)
    for prev_step, step in iter_step_slices(forward_positions):
        prev_scores = path_scores[:, prev_step]
        path_scores[:, step] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )
    labels = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= path_scores.max(axis=0) - switch_penalty
    indices = np.arange(len(word_ids))
    for prev_step, step in iter_step_slices(reversed(forward_positions)):
        np.copyto(
            labels[prev_step],
            labels[step],
            where=can_keep_label[labels[step], indices[prev_step]],
        )
    return labels[packed_idx]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk_slice in arrays.chunks(texts):
                words = arrays.EncodedWords.of(texts[chunk_slice])
                word_idx, script_ids, ngrams = _extract_char_features(words.vocabulary)
                word_counts = np.bincount(words.ids)[word_idx].astype(float)
                counts = sum(
                    np.bincount(feature_ids, word_counts, _NUM_FEATURES)
                    for feature_ids in (*ngrams, GRAM_BUCKETS + script_ids)
                )
                nonzero_ids = np.flatnonzero(counts)
                columns = [
                    pa.repeat(lang, len(nonzero_ids)),
                    nonzero_ids,
                    counts[nonzero_ids].astype(float),
                ]
                yield pa.record_batch(columns, ["lang", "feature", "n"])


def _extract_char_features(
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each letter's word index, script ID and unigram, bigram and trigram hash buckets."""
    joined = " ".join(
        ["", *pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False), ""]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    letter_idx = np.flatnonzero(is_letter)
    context = np.where(
        is_letter | (code_points > 127), code_points, np.uint32(ord(" "))
    )
    multiplier = np.uint32(arrays.HASH_MULTIPLIER >> np.uint64(32))
    unigrams = context[letter_idx] * multiplier
    bigrams = (unigrams + context[letter_idx - 1]) * multiplier
    trigrams = (bigrams + context[letter_idx + 1]) * multiplier
    ngrams = np.stack([unigrams, bigrams, trigrams]) // np.uint32(2**32 // GRAM_BUCKETS)

    script_lookup = np.zeros(0x110000, np.int32)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_lookup[first : last + 1] = script_id
    return (
        np.cumsum(code_points == ord(" "))[letter_idx] - 1,
        script_lookup[code_points[letter_idx]],
        ngrams,
    )
