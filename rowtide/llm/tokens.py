"""Encode texts as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowtide.llm.arrays import WordCache, lengths_to_offsets, split_words

ENCODE_BATCH_BYTES = 5 * 1024 * 1024

_WORDS_PER_CALL = 512
_WHITESPACE_PROBE = " One  word's\tnext\n\nline,\r\n12 34 !? \x0b\x0cend "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Tokenizes whole texts, appending the EOS token `end_id` and no other special tokens.

    The vocabulary is serialized with the encoder, so executors do not need the file. Broadcast the
    encoder so that each worker reuses a single copy and its cache of token ids per word.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offsets into it."""
        if self._word_cache is None:
            encoded = (self._ids(text or "") for text in texts.to_pylist())
            id_lists = pa.array(encoded, _arrow_list_type(self.dtype))
            bounds = np.arange(len(texts) + 1)
        else:
            words, bounds = split_words(texts)
            id_lists = self._word_cache(words)
        offsets = id_lists.offsets.to_numpy()[bounds]
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self.end_id)
        return ids.astype(self.dtype, copy=False), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        """Per-word cache, or None if the tokenizer keeps whitespace, so ids depend on context."""
        per_word_ids = np.concatenate(
            [self._ids(word) for word in _WHITESPACE_PROBE.split()]
        )
        cacheable = np.array_equal(per_word_ids, self._ids(_WHITESPACE_PROBE))
        return (
            WordCache(partial(_encode_words, self._tokenizer, self.dtype))
            if cacheable
            else None
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype
        )


def _arrow_list_type(dtype: np.dtype) -> pa.DataType:
    return pa.list_(pa.from_numpy_dtype(dtype))


def _encode_words(tokenizer: Tokenizer, dtype: np.dtype, words: pa.Array) -> pa.Array:
    chunks = [pa.array([], _arrow_list_type(dtype))]
    for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(batch)
        )
        chunks.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), np.array(encoded.ids, dtype)
            )
        )
    return pa.concat_arrays(chunks)
