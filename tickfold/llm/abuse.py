"""Weighing the lexicon terms in a text by their context: aimed at someone, or merely quoted."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from tickfold.llm.fuzzy import LexiconMatcher

WINDOW_WORDS = 5
SHORTEST_STEM, LONGEST_ENDING = 4, 5
# The factors by which a spelling or a context changes the weight of a term.
_PER_EDIT = 0.7
_QUOTED = 0.3
_REPORTED = 0.3
_AIMED = 2.0
_MAX_CACHED_WORDS = 500_000

_WORD = re.compile(r"[\w@$]+(?:\*+[\w@$]+)*")
_CLOSING_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»"}
_OPENING_QUOTE_OR_QUOTED_LINE = re.compile(r'["“„«]|^>.*', re.MULTILINE)
_PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n|\Z")
# English, German, French and Spanish words that report speech or talk about a word.
_REPORTED_SPEECH_WORDS = frozenset(
    "called insult quote quoted said says slur term word wrote "
    "nannte sagte schrieb wort zitat "
    "citation dit écrit insulte mot "
    "cita dijo escribió insulto palabra".split()
)
# Words of the same languages that address the reader.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dein dich toi vous êtes eres tú usted".split()
)


def tokenize_with_symbols(text: str) -> list[str]:
    """A text's words in lower case, including any symbols that stand in for letters."""
    return _WORD.findall(text.lower())


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms and stems with weights up to 1, and everyday words that only resemble them."""

    weights: Mapping[str, float]
    ordinary: frozenset[str] = frozenset()
    stems: Mapping[str, float] = field(default_factory=dict)

    def stem_weight(self, word: str) -> float:
        """The weight of the longest stem that the word is a form of, or 0."""
        shortest = max(SHORTEST_STEM, len(word) - LONGEST_ENDING)
        for length in range(len(word), shortest - 1, -1):
            if weight := self.stems.get(word[:length]):
                return weight
        return 0.0


class AbuseStats(NamedTuple):
    """A text's words, how many are terms, how many of those are quoted, and their total weight."""

    words: int
    hits: int
    quoted_hits: int
    evidence: float


class AbuseDetector:
    """Reads texts inside a task, and remembers the words that it has judged."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._matcher = LexiconMatcher(lexicon.weights)
        self._harmless: set[str] = set()

    def read(self, text: str) -> AbuseStats:
        """What the whole text holds."""
        words = tokenize_with_symbols(text)
        if not (weights := dict(self._term_weights(words))):
            return AbuseStats(len(words), 0, 0, 0.0)
        text = text.lower()
        quotation_ends = [end for span in _find_quoted_spans(text) for end in span]
        starts = (
            [found.start() for found in _WORD.finditer(text)] if quotation_ends else []
        )
        hits = [place for place, word in enumerate(words) if word in weights]
        quoted_hits, evidence = 0, 0.0
        for place in hits:
            window = words[max(place - WINDOW_WORDS, 0) : place + WINDOW_WORDS + 1]
            is_quoted = (
                bool(starts) and bisect_right(quotation_ends, starts[place]) % 2 == 1
            )
            factor = _context_factor(window, is_quoted)
            quoted_hits += factor < 1
            evidence += weights[words[place]] * factor
        return AbuseStats(len(words), len(hits), quoted_hits, evidence)

    def _term_weights(self, words: list[str]) -> Iterator[tuple[str, float]]:
        if len(self._harmless) > _MAX_CACHED_WORDS:
            self._harmless.clear()
        for word in set(words) - self._harmless:
            if weight := self.weigh(word):
                yield word, weight
            else:
                self._harmless.add(word)

    def weigh(self, word: str) -> float:
        """A word's weight as a term, a misspelling of one or a form of a stem; otherwise 0."""
        lexicon = self._lexicon
        if word in lexicon.weights:
            return lexicon.weights[word]
        if word in lexicon.ordinary or word.isdigit():
            return 0.0
        match = self._matcher.match(word)
        misspelt = (
            lexicon.weights[match.term] * _PER_EDIT ** max(match.edits, 1)
            if match
            else 0.0
        )
        return max(misspelt, lexicon.stem_weight(word))


def _find_quoted_spans(text: str) -> Iterator[tuple[int, int]]:
    """The spans of quoted lines and of paired marks. A mark must be closed within its paragraph."""
    place = 0
    for paragraph in _PARAGRAPH_END.finditer(text):
        # A mark that stays open is looked for only once, which keeps the scan linear.
        end, unclosed = paragraph.start(), set()
        while found := _OPENING_QUOTE_OR_QUOTED_LINE.search(text, place, end):
            place = found.end()
            closing = _CLOSING_QUOTES.get(found[0])
            if not closing:
                yield found.span()
            elif (
                closing not in unclosed
                and (closed := text.find(closing, place, end)) >= 0
            ):
                place = closed + 1
                yield found.start(), place
            else:
                unclosed.add(closing)
        place = end


def _context_factor(window: list[str], is_quoted: bool) -> float:
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(window)
    if is_quoted:
        return _QUOTED * (_REPORTED if is_reported else 1)
    if not _SECOND_PERSON_WORDS.isdisjoint(window):
        return _AIMED
    return _REPORTED if is_reported else 1.0
