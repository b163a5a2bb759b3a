"""Batch byte-pair encoding of words in a single trie traversal.

The encoding of a prefix is the encoding of a shorter prefix plus one final token, and only one of
the tokens ending at that position is compatible with its preceding token (Berglund and van der
Merwe, "Formalizing BPE Tokenization"). One token per trie position therefore describes all
encodings, and a prefix shared by several words is encoded only once.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from os.path import commonprefix

_MAX_CACHE_ENTRIES = 1 << 15


@dataclass(slots=True)
class _Node:
    label: str
    children: dict[str, "_Node"] = field(default_factory=dict)
    word: str | None = None


def _insert(node: _Node, word: str) -> None:
    depth = 0
    while depth < len(word):
        child = node.children.get(word[depth])
        if child is None:
            child = node.children[word[depth]] = _Node(word[depth:])
        elif not word.startswith(child.label, depth):
            prefix = commonprefix([child.label, word[depth:]])
            child.label = child.label[len(prefix) :]
            child = node.children[word[depth]] = _Node(prefix, {child.label[0]: child})
        node, depth = child, depth + len(child.label)
    node.word = word


class MergeTable:
    """A BPE vocabulary and its merges in rank order. All input symbols must be in the vocabulary."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._ranks: dict[tuple[int, int], int] = {}
        # (merge rank, left id, right id), indexed by token id. Base symbols have rank -1.
        self._origins = [(-1, -1, -1)] * (max(vocabulary.values()) + 1)
        self._tokens = {
            text: token_id for text, token_id in vocabulary.items() if len(text) == 1
        }
        last_merge_rank = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        for rank, (left, right) in enumerate(merges):
            if (
                max(last_merge_rank.get(left, -1), last_merge_rank.get(right, -1))
                > rank
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} needs a later merge"
                )
            pair = self._tokens.get(left), self._tokens.get(right)
            if None not in pair and self._stay_apart(*pair):
                token_id = self._tokens[left + right] = vocabulary[left + right]
                self._ranks[pair], self._origins[token_id] = rank, (rank, *pair)
        self._prefixes = {
            text[:end] for text in self._tokens for end in range(1, len(text) + 1)
        }
        self._can_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._stay_apart)
        self._step = lru_cache(_MAX_CACHE_ENTRIES)(self._endings)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word."""
        root = _Node("")
        for word in words:
            _insert(root, word)
        step, can_follow = self._step, self._can_follow
        encodings = {}
        # (last token id, token length) for each prefix on the path to the current node.
        states: list[tuple[int, int]] = []
        stack = [(root, 0, "")]
        while stack:
            node, depth, suffix = stack.pop()
            del states[depth:]
            for symbol in node.label:
                suffix, candidates = step(suffix + symbol)
                for state in candidates:
                    token_id, length = state
                    if length > depth or can_follow(
                        states[depth - length][0], token_id
                    ):
                        break
                states.append(state)
                depth += 1
            if node.word is not None:
                encodings[node.word] = _backtrack_tokens(states)
            for child in node.children.values():
                stack.append((child, depth, suffix))
        return encodings

    def _endings(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a token prefix, and the tokens `text` ends with."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order, looking for a merge across the token boundary that
        would have been applied earlier. Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def _backtrack_tokens(states: Sequence[tuple[int, int]]) -> list[int]:
    token_ids, end = [], len(states)
    while end:
        token_id, length = states[end - 1]
        token_ids.append(token_id)
        end -= length
    return token_ids[::-1]
