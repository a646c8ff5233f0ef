"""Cached tokenization that runs a ``tokenizers`` model once per distinct word."""

import json
import os
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, normalizers

from skytypes.llm.tasks import lengths_to_bounds, concat_ranges
from skytypes.llm.words import Words

_SLOTS = 1 << 21
_POOL_IDS = 1 << 24
_WORDS_PER_CALL = 256
_SLOT_DTYPE = np.dtype([("hash", "u8"), ("start", "i4"), ("length", "i4")])

# The pattern CLIP-style tokenizers use to split text into pre-tokens, each encoded separately.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZE_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# The Latin, Greek, Cyrillic and punctuation characters that are unchanged by NFC in any order, and
# that Arrow lowercases and classifies exactly as ``tokenizers`` does.
_PLAIN_WORD_PATTERN = (
    r"^[!-~\x{a1}-\x{12f}\x{131}-\x{2ff}\x{386}\x{388}-\x{482}\x{48a}-\x{52f}\x{1e00}-\x{1eff}"
    r"\x{2010}-\x{2027}\x{2030}-\x{205e}]+$"
)

type _Encoded = tuple[np.ndarray, np.ndarray]


def get_id_dtype(tokenizer_json: str) -> np.dtype:
    """Return the smallest dtype that holds the tokenizer's ids.

    Raises ``ValueError`` unless the tokenizer splits on whitespace and discards it.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode(" one,\t two\n") != encode("one,") + encode("two"):
        raise ValueError("the tokenizer must split at white space and drop it")
    return np.min_scalar_type(max(tokenizer.get_vocab().values()))


class WordTokenizer:
    """A fixed-size word cache around a tokenizer that discards whitespace.

    A word's hash selects a cache slot, which stores the offset and length of its ids in a pool.

    ``tokenizers`` spends most of its time on normalization and pre-tokenization. When those steps
    match CLIP's, Arrow performs them for plain words and each pre-token is cached as its own word,
    so "Rain," and "rain." share one model call. All other words use the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._has_clip_steps = _CLIP_STEPS.items() <= json.loads(tokenizer_json).items()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Words never contain a newline, so a newline token can delimit the words within one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._slots = np.zeros(_SLOTS, _SLOT_DTYPE)
        self._pool = np.empty(0, dtype)

    def encode(self, texts: pa.Array) -> _Encoded:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if len(self._pool) > _POOL_IDS:
            self._slots.fill(0)
            self._pool = np.empty(0, self._pool.dtype)
        return self._cached(texts, self._learn_words)

    def _cached(
        self, texts: pa.Array, encode_misses: Callable[[list[bytes]], np.ndarray]
    ) -> _Encoded:
        """Encode texts from the cache. ``encode_misses`` returns the slots for uncached words."""
        words = Words.of(texts, lower=False)
        hashes = words.hashes()
        slot_indices = (hashes & (_SLOTS - 1)).view(np.int64)
        slots = self._slots.take(slot_indices)
        misses = np.flatnonzero(slots["hash"] != hashes)
        if len(misses):
            distinct_hashes, first_indices, inverse = np.unique(
                hashes[misses], True, True
            )
            new_slots = encode_misses(words.spelled(misses[first_indices]))
            new_slots["hash"] = distinct_hashes
            slots[misses] = new_slots.take(inverse)
            self._slots[slot_indices[misses[first_indices]]] = new_slots
        ids = self._pool.take(concat_ranges(slots["start"], slots["length"]))
        return ids, lengths_to_bounds(slots["length"])[words.bounds]

    def _learn_words(self, words: list[bytes]) -> np.ndarray:
        """Encode plain words from their pre-tokens, and all others with the full pipeline."""
        if not self._has_clip_steps:
            return self._learn_whole(words)
        word_array = pa.array(words, pa.string())
        lowercased = pc.utf8_lower(word_array)
        is_plain = pc.match_substring_regex(word_array, _PLAIN_WORD_PATTERN)
        for added_token in map(self._tokenizer.normalizer.normalize_str, self._added):
            is_plain = pc.and_not(is_plain, pc.match_substring(lowercased, added_token))
        pretokenized = pc.replace_substring_regex(
            lowercased.filter(is_plain), _PRETOKENIZE_PATTERN, r"\0 "
        )
        needs_fallback = ~is_plain.to_numpy(zero_copy_only=False)
        slots = np.empty(len(words), _SLOT_DTYPE)
        slots[~needs_fallback] = self._store(
            *self._cached(pretokenized, self._learn_parts)
        )
        slots[needs_fallback] = self._learn_whole(
            list(compress(words, needs_fallback.tolist()))
        )
        return slots

    def _learn_parts(self, parts: list[bytes]) -> np.ndarray:
        """Map pre-tokens to the byte-level alphabet and encode them directly with the model."""
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        ids, bounds = [], [0]
        for start in range(0, len(parts), _WORDS_PER_CALL):
            lines = b"\n".join(parts[start : start + _WORDS_PER_CALL]).decode()
            for part in to_byte_level(lines).split(to_byte_level("\n")):
                ids += [token.id for token in tokenize(part)]
                bounds.append(len(ids))
        return self._store(np.array(ids, self._pool.dtype), np.array(bounds))

    def _learn_whole(self, words: list[bytes]) -> np.ndarray:
        """Encode words with the full tokenizer pipeline."""
        id_list = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            lines = b"\n".join(words[start : start + _WORDS_PER_CALL]).decode() + "\n"
            id_list += self._tokenizer.encode_batch_fast(
                [lines], add_special_tokens=False
            )[0].ids
        ids = np.array(id_list)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        return self._store(
            np.delete(ids, word_ends),
            lengths_to_bounds(np.diff(word_ends, prepend=-1) - 1),
        )

    def _store(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Append token ids to the pool and return one slot per word, with the hash left unset."""
        offset = len(self._pool)
        slots = np.zeros(len(bounds) - 1, _SLOT_DTYPE)
        slots["start"], slots["length"] = offset + bounds[:-1], np.diff(bounds)
        # No view of the pool is ever exposed, so it can be resized in place instead of copied.
        self._pool.resize(offset + len(ids), refcheck=False)
        self._pool[offset:] = ids
        return slots
