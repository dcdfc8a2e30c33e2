"""Byte-pair encoding of many words at once, by walking a trie of them.

The last token of a word's encoding decides how the encoding ends, and what is
left of the word without it is encoded on its own.  So the last token of each
prefix is found from those of shorter prefixes: it is the one token ending
there that may follow the last token before it.  A walk of the trie, depth
first, finds these once for every prefix that several words share.

Two tokens may stand side by side if no merge ever joins pieces of both.  That
holds for vocabularies whose merges only use tokens of earlier merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

WORD = None  # the key under which a branch keeps one of its words


class Merges:
    """The vocabulary and merge order of a byte-pair encoding whose last letter carries ``end``."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]], end: str) -> None:
        self.ids = dict(vocabulary)
        self.end = end
        self.longest = max(map(len, self.ids))
        self.order = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        used: set[int] = set()
        for at, (left, right) in enumerate(merges):
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            used.update((a, b))
            if whole in used or whole in self.parts:
                raise ValueError("merges must use tokens of earlier merges, and make each token once")
            self.order[a, b] = at
            self.parts[whole] = (at, a, b)
        self.known: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int | float]]:
        """The pieces at one edge of a token, smallest first, each with the merge that uses it up."""
        edge: list[tuple[int, int | float]] = [(token, float("inf"))]
        while token in self.parts:
            at, *parts = self.parts[token]
            token = parts[side]
            edge.append((token, at))
        return edge[::-1]

    def fit(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded."""
        apart = self.known[left, right] = self._stay_apart(self._edge(left, 1), self._edge(right, 0))
        return apart

    def _stay_apart(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (a, a_used), (b, b_used) = left[i], right[j]
            across = self.order.get((a, b), float("inf"))
            # Equal merges go from left to right: first the left token's own, then the one across.
            if across < a_used and across <= b_used:
                return False
            if a_used == b_used == float("inf"):
                return True
            if a_used <= b_used:
                i += 1
            else:
                j += 1


def trie(words: Iterable[str]) -> dict:
    """A trie of distinct words; a word that shares no longer prefix hangs whole on its last branch."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while True:
            letter = word[depth : depth + 1]
            below = node.get(letter)
            if below is None:
                node[letter] = word
                break
            depth += 1
            if isinstance(below, str):
                below = node[letter] = {WORD: below, below[depth : depth + 1]: below}
            node = below
    return root


def encode_words(merges: Merges, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
    """Each of the distinct words, which are not empty, with its token ids."""
    ids, fit, known, longest = merges.ids, merges.fit, merges.known, merges.longest
    # Last token and its length for each prefix of the word at hand.
    token, size = [0], [0]

    def extend(word: str, start: int, stop: int, ending: str = "") -> None:
        """Find the last token of the prefixes with ``start`` up to ``stop`` letters."""
        del token[start:], size[start:]
        for depth in range(start, stop + 1):
            for length in range(1, min(depth, longest) + 1):
                found = ids.get(word[depth - length : depth] + ending)
                if found is None:
                    continue
                if length == depth:
                    break
                pair = token[depth - length], found
                if known[pair] if pair in known else fit(*pair):
                    break
            else:
                raise ValueError(f"no token ends with {word[depth - 1] + ending!r}")
            token.append(found)
            size.append(length)

    waiting: list[tuple[dict | str, int]] = [(trie(words), 0)]
    while waiting:
        node, depth = waiting.pop()
        if isinstance(node, dict):
            if depth:
                extend(node[WORD], depth, depth)
            waiting.extend((below, depth + 1) for letter, below in node.items() if letter is not WORD)
            continue
        at = len(node)
        extend(node, depth, at - 1)
        shared = token[at:], size[at:]
        extend(node, at, at, merges.end)
        encoded = []
        while at:
            encoded.append(token[at])
            at -= size[at]
        token[len(node) :], size[len(node) :] = shared
        yield node, encoded[::-1]
