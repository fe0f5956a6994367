"""Encode text with a `tokenizers` vocabulary, caching ids per distinct word when that gives identical output."""

import json
import os
from array import array
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillscope.llm.arrays import lengths_to_offsets, take_rows
from tillscope.llm.words import split_words

# Maximum number of words cached per worker. Frequent words appear early, so a full cache accepts no new entries.
CACHED_WORDS = 1_000_000

_CALL_ITEMS = 4096

# With these normalizers and pre-tokenizers, ids are unaffected by whitespace, the case of A-Z,
# or a space before a period or comma that follows a letter.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class TokenEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}
        self.id_type = np.dtype(
            np.uint16
            if max(self._tokenizer.get_vocab().values()) < 1 << 16
            else np.uint32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self._wordwise:
            return self._unpacked(self._packed(texts.to_pylist()))
        words = split_words(texts)
        word_parts = split_words(_normalize_words(words.vocabulary))
        ids, offsets = self._unpacked(
            self._remembered(
                word_parts.vocabulary.to_numpy(zero_copy_only=False).tolist()
            )
        )
        for level in (word_parts, words):
            ids, offsets = take_rows(ids, offsets, level.codes)
            offsets = offsets[level.bounds]
        return ids, offsets

    def _remembered(self, words: list[str]) -> list[bytes]:
        cached_ids = list(map(self._known.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        new_ids = self._packed(cache_misses)
        self._known.update(
            islice(zip(cache_misses, new_ids), CACHED_WORDS - len(self._known))
        )
        new_ids_iter = iter(new_ids)
        return [next(new_ids_iter) if ids is None else ids for ids in cached_ids]

    def _packed(self, texts: list[str]) -> list[bytes]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, _CALL_ITEMS)
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for batch in encoded_batches
            for encoding in batch
        ]

    def _unpacked(self, packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        return np.frombuffer(b"".join(packed_ids), self.id_type), lengths_to_offsets(
            sizes // self.id_type.itemsize
        )


def _is_wordwise(config: dict) -> bool:
    """Check whether words can be encoded independently.

    Added tokens must be in angle brackets, which `_normalize_words` leaves unchanged.
    """
    added_tokens = [token["content"] for token in config.get("added_tokens") or []]
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and split off a trailing period or comma to increase cache hits without changing the ids."""
    lowercased = pc.ascii_lower(words)
    has_trailing_punct = pc.and_(
        pc.is_in(pc.utf8_slice_codeunits(lowercased, -1), pa.array([".", ","])),
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(lowercased, -2, -1)),
    )
    normalized = pc.if_else(
        has_trailing_punct, pc.utf8_replace_slice(lowercased, -1, -1, " "), lowercased
    )
    return pc.if_else(pc.match_substring(words, "<"), words, normalized)
