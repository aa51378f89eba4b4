"""Fuzzy matching of words against a lexicon.

A position in the Levenshtein automaton is a node of the lexicon's trie plus the edits used to reach
it, so one pass over a word tests every term at once. Sets of positions are lazily converted to
DFA states and cached. After that, each character costs one lookup.

Edits near the root of the trie would make those sets large, so a forward automaton requires an
exact prefix, and a backward automaton reserves an edit for that prefix. Together they find every
match.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Characters substituted for these letters to evade filters.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_MASK = "*"
_MAX_EDITS = 2
_MAX_STATES = 100_000


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, zero for short terms to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else _MAX_EDITS


class Match(NamedTuple):
    """A matched term and its edit distance from the word.

    Insertions, deletions, substitutions, transpositions and masked letters each count as one edit.
    """

    edits: int
    term: str


class _Position(NamedTuple):
    prefix: str
    edits: int
    masks: int = 0
    owed: str = ""
    """The letter that must come next to complete a transposition."""


class _State:
    def __init__(self, positions: frozenset[_Position], matches: tuple[Match, ...]):
        self.positions, self.matches = positions, matches
        self.moves: dict[str, _State] = {}


class LexiconMatcher:
    """Matches words against a fixed set of terms.

    Any letter may be edited. Lookalike characters and repeated letters cost no edits in any term. A
    letter masked by an asterisk is reported as an edit, but doesn't count toward ``allowed_edits``.
    """

    def __init__(self, terms: Iterable[str]):
        forward_limits, backward_limits = {}, {}
        for term in terms:
            edits = allowed_edits(term)
            head = len(term) // (edits + 1) + 1
            tail = len(term) + 1 - head
            forward_limits[term] = [0] * head + [edits] * tail
            if edits:
                backward_limits[term[::-1]] = [edits - 1] * tail + [edits] * head
        self._forwards = _Automaton(forward_limits)
        self._backwards = _Automaton(backward_limits)

    def match(self, word: str) -> Match | None:
        """Return the closest term within its ``allowed_edits``, breaking ties lexicographically."""
        if word in self._forwards.terms:
            return Match(0, word)
        matches = self._forwards.matches(word)
        for edits, term in self._backwards.matches(word[::-1]):
            matches += (Match(edits, term[::-1]),)
        return min(matches) if matches else None


class _Automaton:
    """A one-directional Levenshtein automaton with an edit limit per term and prefix length."""

    def __init__(self, edit_limits: dict[str, list[int]]):
        self.terms = frozenset(edit_limits)
        self._letters: dict[str, set[str]] = defaultdict(set)
        self._allowance: dict[str, int] = defaultdict(int)
        for term, limits_by_length in edit_limits.items():
            for length, letter in enumerate(term):
                self._letters[term[:length]].add(letter)
            for length, edits in enumerate(limits_by_length):
                self._allowance[term[:length]] = max(
                    self._allowance[term[:length]], edits
                )
        self._forget_states()

    def matches(self, word: str) -> tuple[Match, ...]:
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if not state.positions:
                return ()
        return state.matches

    def _forget_states(self) -> None:
        self._states: dict[frozenset[_Position], _State] = {}
        self._start = _State(frozenset(self._with_omissions(_Position("", 0))), ())

    def _add_move(self, state: _State, char: str) -> _State:
        steps = (
            step for position in state.positions for step in self._steps(position, char)
        )
        positions = frozenset(
            reached for step in steps for reached in self._with_omissions(step)
        )
        if positions not in self._states:
            matches = (
                Match(edits + masks, prefix)
                for prefix, edits, masks, pending_letter in positions
                if prefix in self.terms
                and edits <= allowed_edits(prefix)
                and not pending_letter
            )
            self._states[positions] = _State(positions, tuple(matches))
        state.moves[char] = self._states[positions]
        return state.moves[char]

    def _steps(self, position: _Position, char: str) -> Iterator[_Position]:
        """Yield the positions reachable by consuming one character."""
        prefix, edits, masks, pending_letter = position
        variants = char + _LOOKALIKES.get(char, "")
        if pending_letter:
            if pending_letter in variants:
                yield _Position(prefix, edits, masks)
            return
        letters = self._letters.get(prefix, ())
        yield from (
            _Position(prefix + variant, edits, masks)
            for variant in variants
            if variant in letters
        )
        if char == _MASK:
            yield from (
                _Position(prefix + letter, edits, masks + 1) for letter in letters
            )
        if prefix and prefix[-1] in variants:
            yield position
        if edits < _MAX_EDITS:
            yield _Position(prefix, edits + 1, masks)
            for letter in letters:
                yield _Position(prefix + letter, edits + 1, masks)
                for variant in variants:
                    if variant in self._letters.get(prefix + letter, ()):
                        yield _Position(
                            prefix + letter + variant, edits + 1, masks, owed=letter
                        )

    def _with_omissions(self, position: _Position) -> Iterator[_Position]:
        """Yield the position and those reachable by deletions, if within some term's edit limit."""
        prefix, edits, masks, pending_letter = position
        if edits <= self._allowance[prefix]:
            yield position
            for letter in (
                ()
                if pending_letter or edits == _MAX_EDITS
                else self._letters.get(prefix, ())
            ):
                yield from self._with_omissions(
                    _Position(prefix + letter, edits + 1, masks)
                )
