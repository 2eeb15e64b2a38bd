"""Fuzzy matching of words against a lexicon (Schulz and Mihov, 2002).

The Levenshtein automaton is intersected with the trie of all terms: a DFA state is the set of trie
nodes reachable from the input so far, each with its minimum edit count. States and transitions are
built lazily. Once they are cached, a word costs one lookup per letter regardless of lexicon size.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_MAX_TRANSITIONS = 500_000


class Match(NamedTuple):
    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for `term`; zero if short, to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class _TrieNode:
    """A trie node with the term that ends here, if any, and its subtree's maximum edit budget."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.budget = 0


# A trie node and the letter required next to complete a transposition ("" if none is pending).
_NfaState = tuple[_TrieNode, str]


class _DfaState(NamedTuple):
    positions: dict[_NfaState, int]
    match: Match | None
    transitions: dict[str, _DfaState]


class FuzzyLexicon:
    """Matches words to terms, allowing insertions, deletions, substitutions and transpositions."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        for term in terms:
            node = self._root
            node.budget = max(node.budget, allowed_edits(term))
            for letter in term:
                node = node.children.setdefault(letter, _TrieNode())
                node.budget = max(node.budget, allowed_edits(term))
            node.term = term
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit budget, or None. Ties break alphabetically."""
        state = self._start
        for letter in word:
            state = state.transitions.get(letter) or self._add_transition(state, letter)
            if not state.positions:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _DfaState] = {}
        self._transitions = 0
        self._start = _DfaState({}, None, {})
        _add_epsilon_closure(self._start.positions, self._root, 0)

    def _add_transition(self, state: _DfaState, letter: str) -> _DfaState:
        if self._transitions >= _MAX_TRANSITIONS:
            self._forget_states()
        nfa_states = _step_nfa(state.positions, letter)
        key = frozenset(nfa_states.items())
        if key not in self._states:
            matches = (
                Match(edits, node.term)
                for (node, pending), edits in nfa_states.items()
                if node.term and not pending and edits <= allowed_edits(node.term)
            )
            self._states[key] = _DfaState(nfa_states, min(matches, default=None), {})
        self._transitions += 1
        return state.transitions.setdefault(letter, self._states[key])


def _step_nfa(states: dict[_NfaState, int], letter: str) -> dict[_NfaState, int]:
    next_states: dict[_NfaState, int] = {}
    for (node, pending), edits in states.items():
        if pending:
            if pending == letter:
                _add_epsilon_closure(next_states, node, edits)
            continue
        if letter in node.children:
            _add_epsilon_closure(next_states, node.children[letter], edits)
        if edits < node.budget:
            _add_epsilon_closure(next_states, node, edits + 1)
            for expected, child in node.children.items():
                _add_epsilon_closure(next_states, child, edits + 1)
                if letter in child.children:
                    _add_epsilon_closure(
                        next_states, child.children[letter], edits + 1, expected
                    )
    return next_states


def _add_epsilon_closure(
    states: dict[_NfaState, int], node: _TrieNode, edits: int, pending: str = ""
) -> None:
    """Add an NFA state and every state reachable from it by deletions within the edit budget."""
    if edits < states.get((node, pending), node.budget + 1):
        states[node, pending] = edits
        if not pending and edits < node.budget:
            for child in node.children.values():
                _add_epsilon_closure(states, child, edits + 1)
