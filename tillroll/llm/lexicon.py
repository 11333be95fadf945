"""Match a weighted lexicon against normalised, de-obfuscated text using an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate

import ahocorasick

# Maps each Latin letter to its look-alikes in Cyrillic, Greek and other scripts.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak substitutes for each letter. "1" can mean "i" or "l", so "l" is also folded to "i".
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1l",
    "o": "0",
    "s": "5$",
    "t": "7",
}
STEM_WILDCARD = "*"
# Matches get full weight up to this word count. Above it, they are scaled down by the square root of the length.
SHORT_TEXT_WORDS = 50

_HOMOGLYPH_TO_LATIN = {
    glyph.lower(): latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TO_LATIN |= {
    glyph: latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TO_LETTER = {
    symbol: letter
    for letter, symbols in LEET_SUBSTITUTIONS.items()
    for symbol in symbols
}
_ASCII_FOLD_TABLE = bytes(
    (
        code
        if code > 127
        else ord(
            _LEET_TO_LETTER.get(chr(code), chr(code) if chr(code).isalnum() else " ")
        )
    )
    for code in range(256)
)
_NOT_LATIN = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]+")
_NUMBER = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")
_LEET_I_IN_WORD = re.compile(r"[!|](?<=\w.)(?=\w)")


def fold(text: str | None) -> str:
    """Normalise text to de-obfuscated words separated by single spaces.

    Folds case, character width, invisible characters, homoglyphs and leetspeak, and drops standalone
    numbers and punctuation. Accents are preserved because they distinguish words.
    """
    text = text or ""
    if not text.isascii():
        text = _NOT_LATIN.sub(
            lambda match: "".join(map(_to_latin, match[0])),
            unicodedata.normalize("NFKC", text),
        )
    if "!" in text or "|" in text:
        text = _LEET_I_IN_WORD.sub("i", text)
    return b" ".join(
        _NUMBER.sub(" ", text.lower()).encode().translate(_ASCII_FOLD_TABLE).split()
    ).decode()


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the log-odds they add to `bias`, plus allowlisted phrases in which matches are ignored.

    A term is one or more whole words. A trailing `STEM_WILDCARD` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ()

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """Return the probability that `text` is toxic, and the matched terms."""
        term_counts = self.evidence(fold(text))
        log_odds = self.bias + sum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        return 0.5 + 0.5 * math.tanh(log_odds / 2), sorted(term_counts)

    def evidence(self, folded_text: str) -> dict[str, float]:
        """Return length-normalised term counts for `folded_text`, ignoring matches inside allowlisted phrases."""
        if not len(self._automaton):
            return {}
        padded, matches, allowed_spans = f" {folded_text} ", [], []
        for end, (length, terms, is_exception) in self._automaton.iter(padded):
            if is_exception:
                allowed_spans.append((end - length, padded.index(" ", end)))
            else:
                matches.append((end - length, end, terms))
        if allowed_spans:
            allowed_spans.sort()
            starts = [span[0] for span in allowed_spans]
            max_ends = [-1, *accumulate((span[1] for span in allowed_spans), max)]
            matches = [
                match
                for match in matches
                if max_ends[bisect_right(starts, match[0])] < match[1]
            ]
        scale = math.sqrt(max(1, (folded_text.count(" ") + 1) / SHORT_TEXT_WORDS))
        return {
            term: n / scale
            for term, n in Counter(
                term for *_, terms in matches for term in terms
            ).items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in filter(fold, self.weights):
            pattern = _term_pattern(term)
            _, existing_terms, _ = automaton.get(pattern, (0, (), False))
            automaton.add_word(pattern, (len(pattern), (*existing_terms, term), False))
        for pattern in map(_term_pattern, filter(fold, self.exceptions)):
            automaton.add_word(pattern, (len(pattern), (), True))
        automaton.make_automaton()
        return automaton


def _term_pattern(term: str) -> str:
    return f" {fold(term)}" if term.endswith(STEM_WILDCARD) else f" {fold(term)} "


@lru_cache(maxsize=1 << 16)
def _to_latin(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )
