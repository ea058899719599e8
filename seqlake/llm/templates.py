"""Tokenization of text into literal token sequences and templates with typed placeholders."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqlake.llm import arrays

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, percentage and temperature.
# Plurals ending in "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches foot feet yard mile
    mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre cup pint quart gallon
    second minute hour day week month year
    mph kph knot
    $ € £ ¥ cent dollar euro yen rupee
    % percent ° degree celsius fahrenheit
""".split()
# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words that must not be classified as names when capitalised.
OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it let of on solve suppose that the then there they this to we what when
    where which while who why with you
""".split()

# A token is a kana or Han character, a number, a run of other letters, or a unit symbol.
_TOKEN_OR_SPACE = re.compile(r" |[^\W\d_぀-鿿]+|\d+(?:[.,]\d+)*|[぀-鿿%$€£¥°]")


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts: token types (``kinds``), hashes (``values``) and per-text ``offsets``."""

    kinds: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize and classify each distinct word once. Hashes ignore case and punctuation."""
        words = arrays.EncodedWords.of(texts)
        joined = " ".join([*words.vocabulary.to_numpy(zero_copy_only=False), ""])
        matches = pa.array(_TOKEN_OR_SPACE.findall(joined), pa.large_string())
        is_space = np.asarray(pc.equal(matches, " "))
        tokens_per_word = np.diff(np.flatnonzero(is_space), prepend=-1) - 1
        tokens = matches.filter(~is_space)
        lowercased = pc.utf8_lower(tokens)

        counts = tokens_per_word[words.ids]
        ids = arrays.concat_ranges(
            arrays.lengths_to_offsets(tokens_per_word)[words.ids], counts
        )
        offsets = arrays.lengths_to_offsets(counts)[words.offsets]
        return cls(
            _classify_tokens(tokens, lowercased)[ids],
            arrays.hash_strings(lowercased)[ids],
            offsets,
        )

    def literal(self) -> Tokens:
        """Return the same tokens with every token marked as a literal."""
        return Tokens(np.zeros_like(self.kinds), self.values, self.offsets)

    def template(self) -> Tokens:
        """Merge adjacent placeholders of the same kind, such as a first and a last name."""
        is_boundary = np.ones(len(self.kinds) + 1, bool)
        is_boundary[1:-1] = (self.kinds[1:] == LITERAL) | (
            self.kinds[1:] != self.kinds[:-1]
        )
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1])
        values = np.add.reduceat(self.values, starts)
        return Tokens(self.kinds[starts], values, np.searchsorted(starts, self.offsets))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash each window of ``width`` tokens, using only the kind of each placeholder."""
        canonical = np.where(
            self.kinds == LITERAL, self.values, self.kinds * arrays.HASH_MULTIPLIER
        )
        return arrays.window_hashes(canonical, width)


def _classify_tokens(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    lexicon = {
        **dict.fromkeys(OPENERS, LITERAL),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys(
            [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS if unit[1:])], UNIT
        ),
        **dict.fromkeys(PRONOUNS, PRONOUN),
    }
    idx = (
        pc.index_in(lowercased, pa.array(list(lexicon), lowercased.type))
        .fill_null(-1)
        .to_numpy()
    )
    is_number = pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    conditions = [idx >= 0, np.asarray(is_number), np.asarray(pc.utf8_is_title(tokens))]
    kinds = np.select(
        conditions, [np.array(list(lexicon.values()))[idx], NUMBER, NAME], LITERAL
    )
    return kinds.astype(np.uint8)
