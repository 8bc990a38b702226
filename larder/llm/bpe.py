"""Backtracking byte pair encoding (BPE), with decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair's text on its own yields the same two tokens. The encoder takes the
longest token an Aho-Corasick automaton matches at each position and checks it against the previous
token, falling back to shorter matches and backtracking when none is compatible. Each prefix has
only one valid encoding, so abandoned positions are never revisited and encoding takes linear time.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from larder.llm.arrays import (
    unpack_list_array,
    unpack_string_array,
    build_string_array,
    build_struct_array,
)
from larder.llm.rows import expand_struct
from larder.llm.tasks import make_batched_udf, text_or_empty
from larder.llm.vocabularies import ByteLevelVocabulary

# Pre-tokenization pattern that byte-level tokenizers use to split text before applying merges.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_TABLE_ENTRIES = 2**17


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens.

    Defers to the tokenizers library for unassigned code points, as its Unicode version may differ.
    """
    if text.isprintable() or "Cn" not in map(unicodedata.category, text):
        return _PRETOKENIZE_PATTERN.findall(text)
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:stop] for _, (start, stop) in spans]


class PairCompatibilityCache(dict):
    """Cache of token pair compatibility, filled lazily because there are billions of pairs."""

    def __init__(self, merges: list[list[int]]) -> None:
        """``merges`` lists the left, right and merged token of each merge rule, in rank order."""
        super().__init__()
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origin: dict[int, tuple[int, int, int]] = {}
        merged_tokens = {merged for _, _, merged in merges}
        for rank, (left, right, merged) in enumerate(merges):
            reachable = all(
                part in self._origin or part not in merged_tokens
                for part in (left, right)
            )
            if reachable and self._seam_holds(left, right, rank):
                self._origin.setdefault(merged, (rank, left, right))

    def arises(self, token: int) -> bool:
        """Return whether merges can produce this token; an earlier merge may always preempt it."""
        return token in self._origin

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _TABLE_ENTRIES:
            self.clear()
        compatible = self[pair] = self._seam_holds(*pair, len(self._rank))
        return compatible

    def _seam_holds(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo both tokens' merges in reverse and check no earlier merge crosses their boundary."""
        byte_origin = -1, None, None
        while self._rank.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origin.get(left, byte_origin)
            right_rank, right_prefix, _ = self._origin.get(right, byte_origin)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # A merge applies left to right, so the boundary wins a tie with the right token.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class BacktrackingBpe(ByteLevelVocabulary):
    """BPE tokenizer that matches the tokenizers library's output without using its encoder."""

    def __init__(self, path: str | Path) -> None:
        super().__init__(path)
        model = json.loads(self.definition)["model"]
        vocab = model["vocab"]
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        ids, offsets = unpack_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.token_bytes))
        # All tokens share one buffer, and ``take`` copies from it using the offset table.
        data, token_offsets = unpack_string_array(
            self.token_bytes.take(pa.array(ids, mask=is_unknown))
        )
        texts = build_string_array(data, token_offsets[offsets])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw_texts = texts.view(pa.binary()).to_pylist()
            return pa.array([text.decode(errors="replace") for text in raw_texts])
        return texts

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        return pa.array(
            map(self._encode_chunk, chunks.to_pylist()), pa.list_(pa.int32())
        )

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for part in self._special_token.split(chunk):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
            else:
                for piece in _pretokenize(part):
                    ids += self._encode_piece(piece.encode().decode("latin-1"))
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode a pre-token, given as a string with one character per byte."""
        automaton, compatible = self._tables
        # Matches arrive in order of end position, so each position's longest token comes last.
        candidates: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end_pos, match in automaton.iter(piece):
            candidates[end_pos + 1 - match[1]].append(match)

        tokens, token_starts, pos = [], [], 0
        while pos < len(piece):
            if not candidates[pos]:
                tokens.pop()
                pos = token_starts.pop()
                continue
            token, length = candidates[pos].pop()
            if not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                token_starts.append(pos)
                pos += length
        return tokens

    @cached_property
    def _tables(self) -> tuple[ahocorasick.Automaton, PairCompatibilityCache]:
        pair_cache = PairCompatibilityCache(self._merges.tolist())
        automaton = ahocorasick.Automaton()
        for token, raw_bytes in enumerate(self.token_bytes.to_pylist()):
            if len(raw_bytes) == 1 or pair_cache.arises(token):
                automaton.add_word(raw_bytes.decode("latin-1"), (token, len(raw_bytes)))
        automaton.make_automaton()
        return automaton, pair_cache

    @cached_property
    def _special_token(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


def encode(
    docs: DataFrame, vocabulary: BacktrackingBpe, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Null or empty text yields an empty list.

    With ``round_trip``, the same pass also decodes the ids into a ``decoded`` column.
    Requires no shuffle, and only the vocabulary is broadcast.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        if round_trip:
            return build_struct_array(
                ids=ids, decoded=broadcast_vocab.value.decode(ids)
            )
        return build_struct_array(ids=ids)

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return expand_struct(docs, make_batched_udf(encode_batch, schema)(text_or_empty()))


def decode(df: DataFrame, vocabulary: BacktrackingBpe) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = make_batched_udf(
        lambda id_lists: broadcast_vocab.value.decode(id_lists), "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))
