"""Fuzzy lexicon lookup using Levenshtein automata.

Each word has a Levenshtein automaton that accepts all strings within a bounded edit distance. Its
state is one bit vector per edit count (Wu and Manber, 1992). The automata for a batch of words
traverse the lexicon trie together, pruning a branch as soon as none of its terms can match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from larder.llm.arrays import lengths_to_offsets, ranges

# Ensures that the state of any word within MAX_EDITS of the longest term fits in 64 bits.
MAX_TERM_LENGTH = 60
MAX_EDITS = 2


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance, lower for short terms to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconTrie:
    """Array-backed trie of terms. Nodes are numbered breadth-first, so siblings are adjacent."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has from 1 to {MAX_TERM_LENGTH} characters")
        subtree_max_edits = {"": 0}
        for term in terms:
            for end in range(1, len(term) + 1):
                subtree_max_edits[term[:end]] = max(
                    subtree_max_edits.get(term[:end], 0), allowed_edits(term)
                )
        prefixes = sorted(subtree_max_edits, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )

        self._n_terms = len(terms)
        self._depth = len(prefixes[-1])
        self._n_children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._n_children)[:-1] + 1
        self._letter = np.array(
            [0, *(ord(prefix[-1]) for prefix in prefixes[1:])], np.uint32
        )
        self._reach = np.array([subtree_max_edits[prefix] for prefix in prefixes])
        self._allowed = np.array([allowed_edits(prefix) for prefix in prefixes])
        self._term = np.full(len(prefixes), -1)
        self._term[[node_by_prefix[term] for term in terms]] = np.arange(len(terms))
        # Every automaton can visit all nodes in the top levels, which limits the batch size.
        self._words_at_once = 1 + 2**18 // sum(
            len(p) <= MAX_EDITS + 1 for p in prefixes
        )

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest matching term (-1 if none) and its edit distance.

        Ties are broken by the lowest term index.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(
            (lengths > 0) & (lengths <= self._depth + MAX_EDITS)
        )
        term_ids = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        for start in range(0, len(candidates), self._words_at_once):
            batch = candidates[start : start + self._words_at_once]
            code_points = (
                np.array([words[i] for i in batch])
                .view(np.uint32)
                .reshape(len(batch), -1)
            )
            distances, nearest_ids = np.divmod(
                self._walk(code_points, lengths[batch]), self._n_terms + 1
            )
            matched = distances <= MAX_EDITS
            term_ids[batch[matched]], edits[batch[matched]] = (
                nearest_ids[matched],
                distances[matched],
            )
        return term_ids, edits

    def _walk(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each word's minimum edit distance and term index, packed into one integer."""
        best = np.full(len(lengths), (MAX_EDITS + 1) * (self._n_terms + 1))
        one = np.uint64(1)
        accept_bit = one << lengths.astype(np.uint64)
        # Bit i of row d is set if the trie path matches the word's first i letters within d edits.
        initial_state = np.array(
            [[2 ** (d + 1) - 1] for d in range(MAX_EDITS + 1)], np.uint64
        )
        word_idx = np.arange(len(lengths))
        node = np.zeros(len(lengths), np.int64)
        states = np.repeat(initial_state, len(word_idx), axis=1)
        while len(word_idx):
            n_children = self._n_children[node]
            word_idx = np.repeat(word_idx, n_children)
            node = ranges(self._first_child[node], n_children)
            prev_states = np.repeat(states, n_children, axis=1)
            states = (
                prev_states
                & _letter_bitmasks(self._letter[node], code_points[word_idx])
            ) << one
            for d in range(1, MAX_EDITS + 1):
                states[d] |= (
                    prev_states[d - 1] | (prev_states[d - 1] | states[d - 1]) << one
                )
            states &= accept_bit[word_idx] | accept_bit[word_idx] - one

            edits = ((states & accept_bit[word_idx]) == 0).sum(axis=0)
            accepted = (self._term[node] >= 0) & (edits <= self._allowed[node])
            packed = edits * (self._n_terms + 1) + self._term[node]
            np.minimum.at(best, word_idx[accepted], packed[accepted])

            active = states[self._reach[node], np.arange(len(node))] != 0
            word_idx = word_idx[active]
            node = node[active]
            states = states[:, active]
        return best


def _letter_bitmasks(letters: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a bitmask per row of the positions where that row's letter occurs in its word."""
    bits = np.zeros((len(letters), 8), np.uint8)
    packed = np.packbits(words == letters[:, None], axis=1, bitorder="little")
    bits[:, : packed.shape[1]] = packed
    return bits.view("<u8").ravel()
