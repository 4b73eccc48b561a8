"""A word-level suffix automaton over one shard of reference passages (Blumer et al., 1985)."""

from array import array
from collections.abc import Iterable, Iterator, Sequence

# Per state: transitions, suffix link, length of the longest string, and id of the first document containing it.
Automaton = tuple[list[dict[bytes, int]], array, array, array]

# Sentinel between passages. It never equals a word, so matches cannot cross passage boundaries.
_SEPARATOR = b""


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> Automaton:
    """Build the automaton in document id order, so each state records the first document containing its strings."""
    transitions, suffix_links, lengths, first_doc_ids = automaton = (
        [{}],
        array("i", [-1]),
        array("i", [0]),
        array("q", [0]),
    )
    last, interned_words = 0, {}
    for doc_id, passage in sorted(passages):
        words = [*passage.split(), _SEPARATOR]
        for word in map(interned_words.setdefault, words, words):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_doc_ids.append(doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = _get_or_clone_state(automaton, state, word)
    return automaton


def _get_or_clone_state(automaton: Automaton, state: int, word: bytes) -> int:
    """Return the state whose longest string is that of ``state`` plus ``word``, cloning a longer state if needed."""
    transitions, suffix_links, lengths, first_doc_ids = automaton
    next_state = transitions[state][word]
    if lengths[next_state] == lengths[state] + 1:
        return next_state
    clone = len(transitions)
    transitions.append(transitions[next_state].copy())
    suffix_links.append(suffix_links[next_state])
    lengths.append(lengths[state] + 1)
    first_doc_ids.append(first_doc_ids[next_state])
    while state >= 0 and transitions[state].get(word) == next_state:
        transitions[state][word] = clone
        state = suffix_links[state]
    suffix_links[next_state] = clone
    return clone


def matching_statistics(
    automaton: Automaton, words: Iterable[bytes], doc_id: int
) -> Iterator[int]:
    """Yield the length of the longest match ending at each word, among documents with an id below ``doc_id``."""
    transitions, suffix_links, lengths, first_doc_ids = automaton
    state = length = 0
    for word in words:
        while (next_state := transitions[state].get(word)) is None or first_doc_ids[
            next_state
        ] >= doc_id:
            if state == 0:
                break
            state = suffix_links[state]
            length = lengths[state]
        else:
            state, length = next_state, length + 1
        yield length


def repeated_spans(
    automaton: Automaton, words: Sequence[bytes], doc_id: int, min_words: int
) -> list[tuple[int, int]]:
    """Return the maximal word ranges covered by matches of at least ``min_words`` words."""
    match_lengths = enumerate(matching_statistics(automaton, words, doc_id), 1)
    return merge_ranges(
        (stop - length, stop) for stop, length in match_lengths if length >= min_words
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for start, stop in ranges:
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged
