"""A suffix automaton over words: every run of words of its texts, in linear space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    def __init__(self, texts: Iterable[list[bytes]]):
        self.next: list[dict] = [{}]
        self.link, self.length, self._last = [-1], [0], 0
        for number, text in enumerate(texts):
            for word in text:
                self._add(word)
            self._add(number)  # no text has this word, so no run crosses two texts

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _add(self, word) -> None:
        at, new = self._last, self._state(self.length[self._last] + 1, {}, 0)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            if self.length[to] > self.length[at] + 1:
                copy = self._state(self.length[at] + 1, dict(self.next[to]), self.link[to])
                self.link[to] = copy
                while at >= 0 and self.next[at].get(word) == to:
                    self.next[at][word] = copy
                    at = self.link[at]
                to = copy
            self.link[new] = to
        self._last = new

    def matches(self, text: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the texts contain."""
        at, length = 0, 0
        for word in text:
            while at and word not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if word in self.next[at]:
                at, length = self.next[at][word], length + 1
            yield length
