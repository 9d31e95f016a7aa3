"""A suffix automaton for computing matching statistics against corpus excerpts."""

from collections.abc import Hashable, Sequence

import numpy as np

_POSITION_BITS = 32


def encode_position(doc_id: int, position: int) -> int:
    """Encode a word's corpus position as an integer that sorts by document, then position."""
    return (doc_id << _POSITION_BITS) + position


class SuffixAutomaton:
    """Accepts every word sequence in the added excerpts and tracks its first end position.

    Built online as in Blumer et al. (1985), in time and space linear in the number of words.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._first_end = [0]
        self._last = 0

    def add(self, corpus_pos: int, words: Sequence[bytes], window: int) -> np.ndarray:
        """Add the excerpt at `corpus_pos` and return the mask `repeats` would give afterwards.

        Excerpts must be added in corpus order. A new state's suffix link gives its word's matching
        statistic against all preceding input, so no second pass is needed.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        first_end = self._first_end
        last = self._last
        is_duplicate = bytearray(len(words) + 1)
        # The None sentinel prevents matches from crossing excerpt boundaries.
        for end, word in enumerate([*words, None], corpus_pos):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_end.append(end)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            match_length = length[state] + 1
            if match_length >= window and first_end[target] < end:
                is_duplicate[end - corpus_pos] = True
            if length[target] == match_length:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(match_length)
            first_end.append(first_end[target])
            link[last] = link[target] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        self._last = last
        return np.frombuffer(is_duplicate, bool)[window - 1 : -1]

    def repeats(
        self, corpus_pos: int, words: Sequence[bytes], window: int
    ) -> np.ndarray:
        """Flag each window of `words` at `corpus_pos` that is indexed at an earlier position.

        A word's matching statistic is the length of the longest accepted sequence ending at that
        word. Matches are truncated to `window`, since the shorter sequence may occur earlier.
        """
        transitions = self._moves
        link = self._link
        length = self._length
        first_end = self._first_end
        is_duplicate = bytearray(len(words))
        state = match_length = 0
        for offset, word in enumerate(words):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= window:
                if length[link[state]] >= window:
                    state = link[state]
                is_duplicate[offset] = first_end[state] < corpus_pos + offset
        return np.frombuffer(is_duplicate, bool)[window - 1 :]
