"""Build a suffix automaton over word sequences and compute matching statistics against it."""

from __future__ import annotations

from collections.abc import Iterable

#: Per-state transitions, suffix links and longest sequence lengths. Stored as plain lists so that the
#: automaton can be broadcast.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int]]

_SEPARATOR = b" "


def build_automaton(sequences: Iterable[list[bytes]]) -> Automaton:
    """Build, in linear time, an automaton that accepts every contiguous run of words in any of the sequences."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for sequence in sequences:
        for word in (*sequence, _SEPARATOR):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_links[state]
    return transitions, suffix_links, lengths


def matching_statistics(automaton: Automaton, words: list[bytes]) -> list[int]:
    """Return the length of the longest match ending at each word."""
    transitions, suffix_links, lengths = automaton
    state, length, match_lengths = 0, 0, []
    for word in words:
        while (target := transitions[state].get(word)) is None and state:
            state = suffix_links[state]
            length = lengths[state]
        if target:
            state, length = target, length + 1
        match_lengths.append(length)
    return match_lengths
