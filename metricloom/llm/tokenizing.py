"""Encode text as token ids using a ``tokenizers`` definition."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Characters classified the same in all Unicode versions: Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul.
_SAFE_CHARACTERS = (
    r"\t\n\r\x20-\x7E\xA0-\x{24F}\x{391}-\x{3C9}\x{400}-\x{4FF}\x{2010}-\x{2027}"
    r"\x{3001}-\x{30FE}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)
_LONG_RUN_PATTERN = r"\S{500}|\s{500}"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder whose ids exactly match a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE vocabularies use ``tiktoken``, which is several times faster, with a fallback for texts
    on which the two libraries could differ. The definition is serialized with the encoder, so executors do not
    need access to the file.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._ranks = _merge_ranks(config, Tokenizer.from_str(self._definition))
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._delicate = "|".join(
            [f"[^{_SAFE_CHARACTERS}]", _LONG_RUN_PATTERN, *added_token_patterns]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be non-null."""
        fallback_mask = pc.match_substring_regex(texts, self._delicate).to_pylist()
        ids = (
            self._ids(text.as_py(), use_fallback)
            for text, use_fallback in zip(texts, fallback_mask, strict=True)
        )
        return [np.array(text_ids, TOKEN_ID_DTYPE) for text_ids in ids]

    def _ids(self, text: str, use_fallback: bool) -> list[int]:
        if use_fallback or self._ranks is None:
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._fast_tokenizer.encode_ordinary(text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_tokenizer(self) -> Encoding:
        return Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def _merge_ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the definition is equivalent to merging lowest id first."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if config["normalizer"] or model.get("dropout") or "merges" not in model:
        return None
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(code): byte for code, byte in enumerate(remapped_bytes, 256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= {*char_to_byte, *merged_tokens} or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
