"""Convert texts to templates by replacing numbers, names and units with typed placeholders, keeping the slot values."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerlens.llm import arrays
from buyerlens.llm.words import hash_strings, split_tokens

# Token kinds. A slot value (see ``fillings``) is the hash of the slot's words, with the kind in its two lowest bits.
LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# English number words, and units of money, length, weight, volume and time.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen half twice first third fourth fifth sixth seventh eighth ninth tenth""".split()
UNITS = """% $ € £ ¥ ° percent cent cents dollar dollars euro euros pound pounds yen
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards
    mile miles mph mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
# Words that are capitalised at the start of a sentence and are never treated as names.
SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute determine did do does each every find for
    from given he her his how i if in is it its let now of on she since so solve suppose that the their then there these
    they this to we what when where which while who why with you""".split()
# Pronouns change when names are swapped, so they all map to one placeholder.
PRONOUNS = "he she they him her them his hers their himself herself".split()
# Titles, whose full stop doesn't end a name.
TITLES = "dr mr mrs ms prof".split()

# A window with fewer literal tokens than this would match any list of numbers or names.
MIN_LITERALS = 3

_PUNCTUATION = ".,;:!?()"
_NUMERAL = r"\pN+(?:[.,:]\pN+)*"
_TOKEN = rf"{_NUMERAL}(?i:(?:st|nd|rd|th)\b)?|[\pL\pM]+|[%$€£¥°{_PUNCTUATION}]"
# Matches a price with a leading currency symbol, or a character from a script written without spaces.
_NORMALIZATION_PATTERN = (
    rf"([$€£¥])({_NUMERAL})|([\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]\pM*)"
)


@dataclass(frozen=True)
class HashedTexts:
    """A batch of texts as a flat array of hashed symbols, in either verbatim or template form."""

    verbatim: bool
    offsets: np.ndarray
    symbols: np.ndarray
    # The slot value of each symbol, or 0 for a literal.
    fillings: np.ndarray
    # The token offset at which each symbol starts, followed by the end offset of the last one.
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every window that has enough literals."""
        starts = arrays.ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
        if not self.verbatim:
            cumulative_literals = arrays.counts_to_offsets(self.fillings == 0)
            starts = starts[
                cumulative_literals[starts + width] - cumulative_literals[starts]
                >= MIN_LITERALS
            ]
        return starts, arrays.window_hashes(self.symbols, width)[starts]

    def describe(
        self, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, dict]:
        """Return the text index and output columns for each of the given windows.

        ``place`` is the window's symbol offset within its text; ``start`` and ``end`` are token offsets.
        """
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        widths = np.full(len(starts), width)
        text_starts = self.offsets[text_indices]
        return text_indices, {
            "key": hashes.view(np.int64),
            "verbatim": np.full(len(starts), self.verbatim),
            "place": starts - text_starts,
            "start": self.bounds[starts] - self.bounds[text_starts],
            "end": self.bounds[starts + width] - self.bounds[text_starts],
            "fillings": arrays.list_array(
                self.fillings[arrays.ranges(starts, widths)], widths
            ),
        }

    def echoes(self) -> np.ndarray:
        """Return each slot's distance to the previous equal value in its text, or 0 (prev encoding; Baker, STOC 1993)."""
        text_indices = arrays.owners(np.diff(self.offsets))
        slots = np.flatnonzero(self.fillings)
        slots = slots[np.argsort(self.fillings[slots], kind="stable")]
        is_first = arrays.run_start_mask(self.fillings[slots]) | arrays.run_start_mask(
            text_indices[slots]
        )
        distances = np.zeros(len(self.symbols), np.uint64)
        distances[slots] = np.where(is_first, 0, np.diff(slots, prepend=0))
        return distances


def hash_tokens_and_templates(texts: pa.Array) -> tuple[HashedTexts, HashedTexts]:
    """Hash the texts in verbatim form (ignoring case, punctuation and whitespace) and in template form.

    Names are detected by capitalisation, so only the verbatim form can match a copy with different casing. In the
    template form, one slot covers an entire value, such as "Dr. Mary Ann O'Brien" or "twenty-five".
    """
    tokens = split_tokens(texts, _TOKEN, _normalize_words)
    casefolded = pc.replace_substring(pc.utf8_lower(tokens.vocabulary), "ß", "ss")
    word_kinds = _classify_tokens(tokens.vocabulary, casefolded)
    word_hashes = hash_strings(casefolded)
    placeholders = hash_strings(pa.array(["<pronoun>", "<number>", "<name>", "<unit>"]))
    # Invert the literal hashes so that template windows never match verbatim windows.
    template_hashes = np.where(
        (word_kinds != LITERAL) | _is_in(casefolded, PRONOUNS),
        placeholders[word_kinds],
        ~word_hashes,
    )
    value_hashes = word_hashes.copy()
    unit_indices = np.flatnonzero(word_kinds == UNIT)
    value_hashes[unit_indices] = hash_strings(
        pc.utf8_rtrim(casefolded.take(unit_indices), "s")
    )

    word_positions = np.flatnonzero(
        ~_is_in(casefolded, list(_PUNCTUATION))[tokens.codes]
    )
    codes = tokens.codes[word_positions]
    offsets = np.searchsorted(word_positions, tokens.offsets)
    verbatim = HashedTexts(
        True,
        offsets,
        word_hashes[codes],
        np.zeros(len(codes), np.int64),
        np.arange(len(codes) + 1),
    )

    kinds = word_kinds[codes]
    follows_punctuation = (np.diff(word_positions, prepend=0) > 1) & ~np.roll(
        _is_in(casefolded, TITLES)[codes], 1
    )
    is_boundary = np.append(
        (kinds == LITERAL) | arrays.run_start_mask(kinds) | follows_punctuation, True
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    symbol_starts = bounds[:-1]
    slot_values = (
        np.add.reduceat(value_hashes[codes], symbol_starts) << np.uint64(2)
        | kinds[symbol_starts]
    )
    slot_values[kinds[symbol_starts] == LITERAL] = 0
    symbols = template_hashes[codes[symbol_starts]]
    return verbatim, HashedTexts(
        False,
        np.searchsorted(bounds, offsets),
        symbols,
        slot_values.view(np.int64),
        bounds,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Apply NFKD, strip invisible characters, rewrite "$5" as "5 $", and split Chinese and Japanese by character."""
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(words, "NFKD"), r"\p{Cf}", ""
    )
    return pc.replace_substring_regex(normalized, _NORMALIZATION_PATTERN, r" \2 \1\3 ")


def _classify_tokens(words: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def matches_pattern(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    is_number = matches_pattern(r"^\pN") | _is_in(casefolded, NUMBER_WORDS)
    is_name = matches_pattern(r"^\p{Lu}(?:\pM*$|.*\p{Ll})") & ~_is_in(
        casefolded, SENTENCE_STARTERS
    )
    return np.select(
        [is_number, _is_in(casefolded, UNITS), is_name], [NUMBER, UNIT, NAME], LITERAL
    ).astype(np.uint8)


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(word_list)).to_numpy(zero_copy_only=False)
