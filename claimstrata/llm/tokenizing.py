"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimstrata.llm.arrays import lengths_to_offsets, flatten_bytes

_MAX_REMEMBERED_BYTES = 1 << 25
_WORDS_PER_SEQUENCE = 64
_WORDS_PER_CALL = 1 << 12
_PUNCTUATION = ".,;:!?"
# Pre-tokenizers that drop whitespace and split a letter from trailing punctuation,
# followed by the steps that never operate across either boundary.
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LEVEL_STEPS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)


class TextEncoder:
    """Encoder that matches the library's ids for whole texts, without special tokens, truncation or padding.

    If the tokenizer handles whitespace-separated words independently, each worker encodes a word on first use
    and stores the result in a size-bounded cache, which is several times faster.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.by_word = _supports_word_level_encoding(json.loads(self._definition))
        self._words = pa.array([], pa.string())
        max_token_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self._ids = pa.array(
            [], pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max_token_id)))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.by_word:
            id_lists = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(id_lists), np.uint32
            ), lengths_to_offsets([len(ids) for ids in id_lists])
        word_lists = pc.ascii_split_whitespace(_separate_punctuation(texts))
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return ids.flatten().to_numpy().astype(np.uint32), offsets.astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        words = pa.concat_arrays([self._words, uncached])
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(batch.to_pylist()) for batch in batches)]
        )
        # The earliest words seen are the most frequent, so a full cache evicts its newest quarter.
        cache_size = (
            len(words)
            if words.nbytes + ids.nbytes <= _MAX_REMEMBERED_BYTES
            else len(self._words) * 3 // 4
        )
        self._words, self._ids = words[:cache_size], ids[:cache_size]
        return ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_SEQUENCE):
            sequence = words[start : start + _WORDS_PER_SEQUENCE]
            encoded = self._tokenizer.encode(
                sequence, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(sequence)
                )
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)),
            pa.array(ids, self._ids.type.value_type),
        )


def _separate_punctuation(texts: pa.Array) -> pa.StringArray:
    """Insert a space between a letter and trailing punctuation, which greatly reduces the number of distinct words."""
    data, offsets = flatten_bytes(texts)
    punct_indices = 1 + np.flatnonzero(
        np.logical_or.reduce([data[1:] == byte for byte in _PUNCTUATION.encode()])
    )
    punct_indices = punct_indices[
        np.isin(data[punct_indices - 1], list(string.ascii_letters.encode()))
    ]
    new_offsets = (offsets + np.searchsorted(punct_indices, offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (new_offsets, np.insert(data, punct_indices, ord(" "))))
    return pa.StringArray.from_buffers(len(texts), *buffers)


def _supports_word_level_encoding(definition: dict) -> bool:
    normalizers = _flatten_steps(definition["normalizer"], "normalizers")
    splitter, *remaining_steps = _flatten_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        splitter in _WHITESPACE_PRE_TOKENIZERS
        and all(step in _WORD_LEVEL_STEPS for step in normalizers + remaining_steps)
        and not any(step["type"] == "ByteLevel" for step in normalizers)
        and not definition["model"].get("dropout")
        and not any(
            re.search(rf"[\s{_PUNCTUATION}]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return (
        []
        if step is None
        else step[children_key] if step["type"] == "Sequence" else [step]
    )
