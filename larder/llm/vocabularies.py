"""Wrappers for public tokenizers that encode each distinct text chunk once and cache the result.

Texts are split only at boundaries no token can span, so a text's token ids are the concatenation
of its chunks' ids.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from larder.llm.arrays import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    unpack_string_array,
    build_string_array,
)
from larder.llm.memo import MemoizedFunction
from larder.llm.words import is_space

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

_MAYBE_SPACE, _NOT_SPACE, _LETTER, _NEVER = range(4)


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(folder) / name


class Vocabulary(ABC):
    """A broadcastable tokenizer. It embeds its file's contents, so executors need no local copy."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        data, text_offsets = unpack_string_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._cuts(data)] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = unpack_list_array(
            self._ids_of(build_string_array(data, chunk_offsets))
        )
        return build_list_array(
            ids, id_offsets[chunk_offsets.searchsorted(text_offsets)]
        )

    @property
    @abstractmethod
    def is_byte(self) -> np.ndarray:
        """Mask of byte-fallback ids, which encode characters that have no token as raw bytes."""

    @abstractmethod
    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets where text can be split without changing its token ids."""

    @abstractmethod
    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk."""

    @cached_property
    def _ids_of(self) -> MemoizedFunction:
        return MemoizedFunction(self._encode_chunks)


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library and its file format.

    Special tokens are recognized in the input but never added. Truncation and padding are disabled.
    """

    def __init__(self, path: str | Path) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        _validate_byte_level_config(config, path)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            i: _token_to_bytes(token) for token, i in config["model"]["vocab"].items()
        }
        bytes_by_id |= {i: token.encode() for token, i in self.special_ids.items()}
        self.token_bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )

    @cached_property
    def is_byte(self) -> np.ndarray:
        tokens = self.token_bytes.to_pylist()
        return np.array(
            [token.decode(errors="ignore").encode() != token for token in tokens]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(data[2:] < ord("0")) + 2
        prev_bytes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
        return positions[
            _character_endings()[prev_bytes] >= self._needed_before[data[positions]]
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(chunks), 1024):
            batch = chunks[start : start + 1024].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            parts.append(
                build_list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(counts)
                )
            )
        return pa.concat_arrays(parts)

    @cached_property
    def _needed_before(self) -> np.ndarray:
        """Minimum class of the preceding character that allows a split, indexed by byte value.

        Whitespace starts a new chunk after any non-whitespace, and punctuation after a letter.
        """
        min_class = np.full(256, _NEVER, np.uint8)
        min_class[ord("!") : ord("0")] = _LETTER
        min_class[is_space(np.arange(256, dtype=np.uint8))] = _NOT_SPACE
        min_class[list("".join(self.special_ids).encode())] = _NEVER
        return min_class

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class PieceVocabulary(Vocabulary):
    """A SentencePiece model with byte fallback that preserves whitespace and splits words on it."""

    def __init__(self, path: str | Path) -> None:
        self.model = Path(path).read_bytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # The model prepends a space to each text. Add it here so every chunk starts with one.
        texts = texts.cast(pa.string())
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    @cached_property
    def is_byte(self) -> np.ndarray:
        processor = self._processor
        return np.array(
            [processor.is_byte(i) for i in range(processor.get_piece_size())]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        # 0x81 is the last byte of U+2581, which the model also treats as a space.
        return (
            np.flatnonzero(
                (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
            )
            + 1
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        unprefixed = [chunk[1:] for chunk in chunks.to_pylist()]
        encoded = self._processor.encode(unprefixed, num_threads=1)
        space_ids = [self._processor.piece_to_id("\u2581")]
        return pa.array([ids or space_ids for ids in encoded], pa.list_(pa.int32()))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def _token_to_bytes(token: str) -> bytes:
    """Decode a byte-level token, in which unprintable bytes are mapped to U+0100 and above."""
    return token.translate(_unprintable_bytes()).encode("latin-1")


@cache
def _unprintable_bytes() -> dict[int, int]:
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 0x100))


@cache
def _character_endings() -> np.ndarray:
    """Build a conservative character class table, indexed by the two bytes before a boundary."""
    char_classes = np.full((256, 256), _NOT_SPACE, np.uint8)
    # U+3000 is the highest whitespace code point, and letters below U+0500 are old enough to be in
    # any tokenizer's Unicode version.
    for character in map(chr, range(0x3001)):
        if character.isspace() or (character.isalpha() and ord(character) < 0x500):
            *lead_bytes, last_byte = character.encode()
            char_class = _MAYBE_SPACE if character.isspace() else _LETTER
            char_classes[lead_bytes[-1] if lead_bytes else slice(None), last_byte] = (
                char_class
            )
    return char_classes.ravel()


def _validate_byte_level_config(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = "lstrip", "rstrip", "single_word"
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
