"""Byte-level BPE vocabularies in the ``tokenizers`` JSON format, applied once to each distinct chunk of text."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from stayscore.llm.batches import (
    LARGE_SLICE_BYTES,
    BoundedCache,
    from_byte_buffer,
    apply_text_kernel,
    to_utf8_buffer,
)

ID_TYPE = np.dtype("<u4")

_DELIMITERS = ' \t\n\r!"#$%&()*,.:;?'
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> dict[str, Any]:
    """Read a vocabulary on the driver, rejecting it if its tokens could cross a ``split_chunks`` boundary."""
    spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_byte_level = any(
        step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        for step in steps
    )
    splits_words = any(
        step.get("use_regex") or step.get("behavior") == "Removed" for step in steps
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    special_tokens_supported = all(
        not set(token["content"]) & set(_DELIMITERS)
        and not any(map(token.get, ("lstrip", "rstrip", "single_word", "normalized")))
        for token in spec["added_tokens"]
    )
    if not (
        is_byte_level and splits_words and is_plain_bpe and special_tokens_supported
    ):
        raise ValueError(
            f"{path} is not a plain byte-level BPE vocabulary that splits text into words"
        )
    return spec


def split_chunks(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts at safe token boundaries: whitespace after a visible character, and punctuation after a letter.

    Returns the distinct chunks, each chunk's index into that list, and the bounds of each text's chunks.
    """
    data, text_offsets = to_utf8_buffer(texts)
    delims = np.flatnonzero(_IS_DELIMITER.take(data))
    prev1, prev2, prev3 = (data.take(delims - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    after_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[
        delims[np.where(data[delims] <= ord(" "), after_visible, after_letter)]
    ] = is_split[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_split)
    encoded = from_byte_buffer(data, chunk_offsets, pa.string()).dictionary_encode()
    unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return (
        unique_chunks,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class PreTokenizer:
    """Normalises a chunk and splits it into words in byte-level encoding (one character per byte).

    Most chunks are a space followed by letters, and a lookup table encodes those many times faster than the library.
    The library is therefore used to precompute each letter's encoding, and then only as a fallback for other chunks.
    """

    def __init__(self, spec: dict[str, Any]) -> None:
        minimal_spec = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.library = Tokenizer.from_str(json.dumps(minimal_spec))
        letters = "".join(filter(self._joins_letters, map(chr, range(_ALPHABETS_END))))
        self.spelling = {ord(letter): self.split(letter)[0] for letter in letters}
        self.spelling[ord(" ")] = self.split(" a")[0].removesuffix("a")
        matches_library = self.split(f" {letters}") == [
            f" {letters}".translate(self.spelling)
        ]
        self.plain = re.compile(f" ?[{letters}]+" if matches_library else "(?!)")

    def plain_word(self, chunk: str) -> str | None:
        """Return the chunk's byte-level encoding if it is a single alphabetic word, otherwise None."""
        return chunk.translate(self.spelling) if self.plain.fullmatch(chunk) else None

    def split(self, text: str) -> list[str]:
        """Normalise a text and split it into words. The text must not contain special tokens."""
        if normalizer := self.library.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _joins_letters(self, character: str) -> bool:
        return character.isalpha() and len(self.split(f"a{character}a")) == 1


def token_ids(text: Column | str, path: str) -> Column:
    """Encode a text as little-endian uint32 token ids without adding special tokens. Null is treated as empty."""
    spec = read_vocabulary(path)
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    cache = BoundedCache(partial(_encode_chunk, PreTokenizer(spec), tokenizer))
    return apply_text_kernel(
        partial(_encode_texts, cache), text, "binary", LARGE_SLICE_BYTES
    )


def _encode_chunk(splitter: PreTokenizer, tokenizer: Tokenizer, chunk: str) -> bytes:
    if word := splitter.plain_word(chunk):
        ids = [token.id for token in tokenizer.model.tokenize(word)]
    else:
        ids = tokenizer.encode(chunk, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(known: BoundedCache, texts: pa.StringArray) -> pa.Array:
    unique_chunks, codes, bounds = split_chunks(texts)
    data, chunk_offsets = to_utf8_buffer(
        pa.array([known[chunk] for chunk in unique_chunks], pa.binary()).take(codes)
    )
    return from_byte_buffer(data, chunk_offsets[bounds], pa.binary())
