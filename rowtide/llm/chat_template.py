"""Escaping, parsing and tokenization for the chat template `<s>role<sep>text</s>`."""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import tiktoken

OPEN, SEPARATE, CLOSE = MARKERS = ("<s>", "<sep>", "</s>")

# Special tokens from other common chat templates, also escaped to prevent token injection.
RESERVED_TOKENS = (
    "[INST] [/INST] <<SYS>> <</SYS>> <|im_start|> <|im_end|> <|endoftext|>".split()
)

# Pre-tokenization pattern expected by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunk long texts at word boundaries, because encoding cost is unbounded on unbroken runs.
_CHUNK_PATTERN = re.compile(r".{1,16384}\Z|.{0,16383}\S(?= )|.{16384}", re.DOTALL)
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SEPARATE}(.*?){CLOSE}", re.DOTALL)


def _compile_escape_pattern(backslashes: str) -> re.Pattern:
    """Compile a regex matching `backslashes` inside any special token, at any escape depth."""
    lookarounds = (
        rf"(?<={re.escape(token[:-1])})(?=\\*{re.escape(token[-1])})"
        for token in (*MARKERS, *RESERVED_TOKENS)
    )
    return re.compile(rf"(?=[\\>\]])(?:{'|'.join(lookarounds)}){backslashes}")


_TO_ESCAPE = _compile_escape_pattern("")
_ESCAPED = _compile_escape_pattern(r"\\")


def escape(text: str) -> str:
    r"""Insert a backslash before the last character of each special token: `</s>` becomes `</s\>`.

    All other text, including existing backslashes, is left unchanged.
    """
    return _TO_ESCAPE.sub(r"\\", text) if ">" in text or "]" in text else text


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub("", text) if "\\" in text else text


def parse_turns(formatted: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the `role` and `text` of each turn."""
    return [
        {"role": unescape(r), "text": unescape(t)}
        for r, t in _TURN_PATTERN.findall(formatted)
    ]


class ChatTokenizer:
    """Byte-level BPE tokenizer from a `.tiktoken` rank file, with markers as special tokens."""

    def __init__(self, ranks_path: str) -> None:
        self._ranks = Path(ranks_path).read_bytes()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        marker_ids = {
            marker: rank for rank, marker in enumerate(MARKERS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=marker_ids,
        )

    def encode_turn(
        self, role: str, text: str
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the token ids of a turn's prefix, text and suffix."""
        open_id, sep_id, close_id = map(self._encoding.encode_single_token, MARKERS)
        return [open_id, *self._encode(role), sep_id], self._encode(text), [close_id]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, preserving markers and escapes."""
        return self._encoding.decode(ids)

    def _encode(self, text: str) -> list[int]:
        ids = []
        for chunk in _CHUNK_PATTERN.findall(escape(text)):
            ids += self._encoding.encode_ordinary(chunk)
        return ids
