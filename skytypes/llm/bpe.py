"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes. Each prefix of a text therefore has exactly one valid last token: the one that ends there
and can follow the last token of the preceding prefix. The state stored for a prefix never depends
on later bytes, so appends are exact and words with a common prefix share cached results.

Token IDs are packed in a binary column as little-endian unsigned 32-bit integers.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, normalizers

from skytypes.llm.tasks import (
    select_id_and_text,
    cache_per_worker,
    slice_batches,
    unpack_binary,
)

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MEMO_ENTRIES = 690_000
_MAX_CACHED_PIECE_BYTES = 48


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when the cache is full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


def _make_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches ``pattern`` the same way tokenizer libraries do.

    ``regex`` recognizes newer Unicode letters and digits than those libraries, so characters they
    treat as unassigned are matched as symbols. Python considers none of these characters printable,
    so printable text can skip the masking.
    """
    compiled = regex.compile(pattern)
    mask_unassigned = normalizers.Replace(
        Regex(r"\p{Cn}"), "\N{REPLACEMENT CHARACTER}"
    ).normalize_str
    translation_table = _BoundedCache(lambda codepoint: mask_unassigned(chr(codepoint)))

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or text.replace("\n", " ").isprintable():
            return compiled.findall(text)
        matches = compiled.finditer(text.translate(translation_table))
        return [text[match.start() : match.end()] for match in matches]

    return pretokenize


class Encoder:
    """Encodes text using BPE merge ranks, which must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._split = _make_pretokenizer(pattern)
        self._longest_by_ending = {
            token[-3:]: len(token) for token in sorted(ranks, key=len)
        }
        self._valid = _BoundedCache(self._survives_merging)
        self._prefix_ids = _BoundedCache(self._encode_piece)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs."""
        return b"".join(
            map(self._prefix_ids.__getitem__, map(str.encode, self._split(text)))
        )

    def edit(self, ids: bytes, start: int, stop: int, replacement: str) -> bytes:
        """Return the packed token IDs after replacing the byte range ``[start, stop)`` of the text.

        Only the words around the edit are re-encoded. This requires a pattern, like the default,
        that always splits between a visible ASCII character and a space.
        """
        tokens = [
            self.tokens[token_id] for token_id in np.frombuffer(ids, "<u4").tolist()
        ]
        offsets = [0, *accumulate(map(len, tokens))]
        if not 0 <= start <= stop <= offsets[-1]:
            raise ValueError(
                f"bytes {start} to {stop} lie outside a text of {offsets[-1]} bytes"
            )

        def is_boundary(index: int) -> bool:
            return tokens[index][0] == 32 and 32 < tokens[index - 1][-1] < 127

        left = next(
            filter(is_boundary, range(bisect_left(offsets, start) - 1, 0, -1)), 0
        )
        right = next(
            filter(is_boundary, range(bisect_right(offsets, stop), len(tokens))),
            len(tokens),
        )
        old = b"".join(tokens[left:right])
        new = (
            old[: start - offsets[left]]
            + replacement.encode()
            + old[stop - offsets[left] :]
        )
        return ids[: 4 * left] + self.encode(new.decode()) + ids[4 * right :]

    def last_token(
        self, data: bytes, end: int, last_token_at: Callable[[int], int]
    ) -> int:
        """Return the ID of the valid last token of ``data[:end]``.

        ``last_token_at`` maps the length of each shorter prefix to its last token ID.
        """
        max_length = (
            self._longest_by_ending.get(data[end - 3 : end], 2) if end > 2 else end
        )
        get_rank, is_valid = self._ranks.get, self._valid
        for start in range(max(end - max_length, 0), end):
            token_id = get_rank(data[start:end])
            if (
                token_id is not None
                and is_valid[(last_token_at(start), token_id) if start else (token_id,)]
            ):
                return token_id
        raise ValueError(
            f"the vocabulary has no token for the byte {data[end - 1]:#04x}"
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        """Encode one piece. Short pieces share a prefix cache; long ones get their own table."""
        if len(piece) > _MAX_CACHED_PIECE_BYTES:
            ids = PrefixTable(self, piece).ids()
            return struct.pack(f"<{len(ids)}I", *ids)
        if not piece:
            return b""
        cache = self._prefix_ids
        token_id = self.last_token(
            piece,
            len(piece),
            lambda length: int.from_bytes(cache[piece[:length]][-4:], "little"),
        )
        return cache[piece[: -len(self.tokens[token_id])]] + token_id.to_bytes(
            4, "little"
        )

    def _survives_merging(self, ids: tuple[int, ...]) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces them."""
        tokens = [self.tokens[token_id] for token_id in ids]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while merges := [
            (rank, i)
            for i in range(len(parts) - 1)
            if (rank := self._ranks.get(parts[i] + parts[i + 1])) is not None
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == tokens


class PrefixTable:
    """Stores the last token of every prefix of a piece, with support for append and truncate."""

    def __init__(self, encoder: Encoder, data: bytes = b""):
        self._encoder = encoder
        self._data = b""
        self._last = [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self._data += data
        for end in range(len(self._last), len(self._data) + 1):
            self._last.append(
                self._encoder.last_token(self._data, end, self._last.__getitem__)
            )

    def truncate(self, length: int) -> None:
        self._data = self._data[:length]
        del self._last[length + 1 :]

    def ids(self) -> list[int]:
        ids, end = [], len(self._data)
        while end:
            ids.append(self._last[end])
            end -= len(self._encoder.tokens[ids[-1]])
        return ids[::-1]


def encode_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full without a shuffle, returning ``doc_id`` and packed ``ids``.

    Emits one row per input row, including duplicates and rows with a null ID. Null or empty text
    produces no tokens. Special-token strings are encoded as plain text. Other columns are ignored.
    """
    get_encoder = cache_per_worker(docs.sparkSession, Encoder, dict(ranks), pattern)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids = pa.array(
                map(get_encoder().encode, batch["text"].to_pylist()), pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def with_decoded(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode the packed ``ids`` into a binary ``decoded`` column, replacing it if it exists.

    Null ``ids`` decode to empty bytes. The result is null if any token ID is out of vocabulary.
    """
    df = encoded_df.drop("decoded")
    get_decode_table = cache_per_worker(
        df.sparkSession, _build_decode_table, dict(ranks)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            ids, offsets = unpack_binary(batch["ids"], "<u4")
            tokens = get_decode_table().take(
                np.minimum(ids, len(get_decode_table()) - 1)
            )
            texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
            yield batch.append_column("decoded", texts)

    return df.mapInArrow(
        decode, StructType([*df.schema, StructField("decoded", BinaryType())])
    )


def apply_edits(edits_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Update ``ids`` by replacing the text's byte range ``[start, stop)`` with ``replacement``.

    To append, set both offsets to the text's byte length. Rows with a null in any of the four
    columns are left unchanged.
    """
    get_encoder = cache_per_worker(edits_df.sparkSession, Encoder, dict(ranks))

    @arrow_udf("binary")
    def edit_ids(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        ids = [row[0] if None in row else get_encoder().edit(*row) for row in rows]
        return pa.array(ids, pa.binary())

    return edits_df.withColumn("ids", edit_ids("ids", "start", "stop", "replacement"))


def _build_decode_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Build a lookup table from token ID to bytes, with a trailing null for out-of-range IDs."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())
