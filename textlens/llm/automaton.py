"""A generalised suffix automaton (Blumer et al., 1985) over sequences of words."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Accepts every word-level substring of the sequences added to it.

    A state represents substrings with the same end positions: one of ``longest[state]`` words, and
    its suffixes longer than those of the suffix link ``link[state]``. State 0 is the empty string.
    There are at most two states and three transitions per word, which bounds the broadcast size.
    """

    def __init__(self, sequences: Iterable[Iterable[bytes]] = ()):
        self.longest = [0]
        self.link = [0]
        self._moves: list[dict[bytes, int]] = [{}]
        self._repeats = [True]
        for words in sequences:
            self.add(words)

    def add(self, words: Iterable[bytes]) -> int:
        """Add a sequence and return its state, which is stable across later additions."""
        transitions = self._moves
        link = self.link
        longest = self.longest
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._seen_again(last, word)
                continue
            state, last = last, len(transitions)
            self._new_state(longest[state] + 1, 0, {})
            while word not in transitions[state]:
                transitions[state][word] = last
                if state == 0:
                    break
                state = link[state]
            else:
                link[last] = self._seen_again(state, word)
        return last

    def _new_state(
        self, longest: int, link: int, transitions: dict[bytes, int]
    ) -> None:
        self.longest.append(longest)
        self.link.append(link)
        self._moves.append(transitions)
        self._repeats.append(False)

    def _seen_again(self, state: int, word: bytes) -> int:
        """Return the transition target marked as repeated, cloned if it has longer substrings."""
        transitions, link = self._moves, self.link
        target = transitions[state][word]
        if self.longest[target] > self.longest[state] + 1:
            original, target = target, len(transitions)
            self._new_state(
                self.longest[state] + 1, link[original], transitions[original].copy()
            )
            link[original] = target
            while transitions[state].get(word) == original:
                transitions[state][word] = target
                state = link[state]
        self._repeats[target] = True
        return target

    def matches(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield matching statistics for matches of at least ``min_length`` (>= 1) words.

        Each ``(end, length, state)`` tuple describes the longest accepted substring that ends at
        the exclusive position ``end`` in ``words``.
        """
        transitions = self._moves
        link = self.link
        longest = self.longest
        state = length = 0
        for end, word in enumerate(words, 1):
            next_state = transitions[state].get(word)
            while next_state is None and state:
                state = link[state]
                length = longest[state]
                next_state = transitions[state].get(word)
            if next_state is not None:
                state = next_state
                length += 1
                if length >= min_length:
                    yield end, length, state

    def repeated_spans(
        self, words: Iterable[bytes], min_length: int
    ) -> list[tuple[int, int]]:
        """Return the maximal spans of at least ``min_length`` words that were added more than once.

        Spans are sorted and may overlap, but none contains another.
        """
        spans: list[tuple[int, int]] = []
        for end, length, state in self.matches(words, min_length):
            if not self._repeats[state]:
                length = self.longest[self.link[state]]
            if length >= min_length:
                if spans and spans[-1][0] == end - length:
                    spans.pop()
                spans.append((end - length, end))
        return spans
