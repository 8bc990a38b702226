"""Re-Pair compression of token ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many
pairs, preferring the more frequent one where they overlap, so a few vectorized passes suffice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import build_list_array, mix64, lengths_to_offsets, ranges, runs

# Number of symbols between checkpoints, each of which stores an offset into the uncompressed ids.
CHECKPOINT_INTERVAL = 256
# A rule and its length take as much space as four symbols, so rarer pairs would save nothing.
MIN_PAIR_FREQUENCY = 5
_FIRST_PASS_PAIRS = 1024
# Stop after the first pass that shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.02
_SLOT_BITS = 20


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a ``sequence`` of symbols.

    A terminal symbol ``s`` represents the id ``alphabet[s]``. Symbols beyond the alphabet are
    nonterminals that expand to the pair in a row of ``rules``. ``lengths[s]`` is the number of ids
    that ``s`` expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress an array of non-negative ids."""
        is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
        is_present[ids] = True
        alphabet = np.flatnonzero(is_present).astype(np.uint32)
        dtype = np.uint16 if len(alphabet) <= 2**15 else np.uint32
        sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
        rules = np.zeros((0, 2), dtype)
        lengths = np.ones(len(alphabet), np.uint32)

        max_pairs = _FIRST_PASS_PAIRS
        while len(sequence) > MIN_PAIR_FREQUENCY and (
            free_symbols := np.iinfo(dtype).max - len(lengths)
        ):
            prev_length = len(sequence)
            sequence, new_rules = _replace_pairs(
                sequence, len(lengths), min(max_pairs, free_symbols, 2**16 - 1)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
            if prev_length - len(sequence) < _MIN_GAIN * prev_length:
                break
            max_pairs *= 3
        checkpoints = lengths_to_offsets(lengths[sequence])[
            ::CHECKPOINT_INTERVAL
        ].astype(np.uint32)
        return cls(alphabet, rules, lengths, checkpoints, sequence)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the symbols that cover them."""
        checkpoint = self.marks.searchsorted(start, "right") - 1
        symbols = self.sequence[
            checkpoint
            * CHECKPOINT_INTERVAL : self.marks.searchsorted(stop)
            * CHECKPOINT_INTERVAL
        ]
        offsets = lengths_to_offsets(self.lengths[symbols]) + self.marks[checkpoint]
        first_idx = offsets.searchsorted(start, "right") - 1
        expanded = self._expand(symbols[first_idx : offsets.searchsorted(stop)])
        return expanded[start - offsets[first_idx] : stop - offsets[first_idx]]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand each distinct symbol once, offsetting a rule's right half by its left's length."""
        is_present = np.zeros(len(self.lengths), bool)
        is_present[symbols] = True
        offsets = lengths_to_offsets(self.lengths * is_present)
        ids = np.empty(offsets[-1], np.uint32)
        pending = np.flatnonzero(is_present)
        positions = offsets[pending]
        while len(pending):
            is_terminal = pending < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[pending[is_terminal]]
            left, right = self.rules[pending[~is_terminal] - len(self.alphabet)].T
            positions = np.concatenate(
                [positions[~is_terminal], positions[~is_terminal] + self.lengths[left]]
            )
            pending = np.concatenate([left, right])
        return build_list_array(ids, offsets).take(symbols).flatten().to_numpy()


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace up to ``max_pairs`` of the most frequent pairs. Return the new sequence and rules."""
    # Use a strided view to read each pair of adjacent symbols as one double-width integer.
    width = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"u{2 * width}", sequence, strides=width
    ).copy()
    top_pairs = _most_frequent_pairs(pairs, max_pairs)
    priority = _pair_priorities(pairs, top_pairs)

    # In a run of identical symbols, only every second pair can be replaced.
    repeat_positions = np.flatnonzero(sequence[1:] == sequence[:-1])
    starts, lengths = runs(repeat_positions - np.arange(len(repeat_positions)))
    priority[repeat_positions[ranges(np.zeros_like(starts), lengths) % 2 == 1]] = 0

    is_local_max = priority > 0
    is_local_max[1:] &= priority[1:] > priority[:-1]
    is_local_max[:-1] &= priority[:-1] > priority[1:]
    positions = np.flatnonzero(is_local_max)
    rule_idx = priority[positions].astype(np.intp) - 1
    is_frequent = np.bincount(rule_idx, minlength=len(top_pairs)) >= MIN_PAIR_FREQUENCY
    should_replace = is_frequent[rule_idx]
    positions = positions[should_replace]
    rule_idx = rule_idx[should_replace]

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (next_symbol + np.cumsum(is_frequent) - 1)[rule_idx]
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), top_pairs[is_frequent].view(
        sequence.dtype
    ).reshape(-1, 2)


def _most_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top ``max_pairs`` pairs that meet the minimum frequency, most frequent last."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_PAIR_FREQUENCY - 1
    frequent_pairs = sorted_pairs[lag:].compress(
        sorted_pairs[lag:] == sorted_pairs[:-lag]
    )
    starts, counts = runs(frequent_pairs)
    # Break ties by hash. In a span of increasing priorities, only the last pair would be replaced.
    tiebreakers = mix64(frequent_pairs[starts].astype(np.uint64)) >> np.uint64(32)
    return frequent_pairs[
        starts[np.argsort(counts << 32 | tiebreakers.view(np.int64))[-max_pairs:]]
    ]


def _pair_priorities(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``top_pairs``, or 0 if it is absent.

    If two top pairs collide in the hash table, the less frequent is deferred to the next pass.
    """
    dtype, bits = pairs.dtype.type, 8 * pairs.itemsize
    multiplier = dtype(0x9E3779B97F4A7C15 >> (64 - bits) | 1)
    shift = dtype(bits - _SLOT_BITS)
    hash_table = np.zeros(2**_SLOT_BITS, np.uint16)
    hash_table[top_pairs * multiplier >> shift] = np.arange(1, len(top_pairs) + 1)
    priorities = hash_table.take(pairs * multiplier >> shift)
    return priorities * (np.insert(top_pairs, 0, 0).take(priorities) == pairs)
