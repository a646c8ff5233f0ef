"""Split a batch of texts on ASCII whitespace and hash the words, vectorized with NumPy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skytypes.llm.tasks import unpack_binary

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool) -> "Words":
        """Split texts into words. Texts must be non-null. ``lower`` lowercases ASCII only."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        joined, offsets = unpack_binary(
            pc.binary_join_element_wise(empty, texts, space), np.uint8
        )
        data = joined.tobytes() + b" " * 8
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 32) | (codes - 9 < 5)
        starts, stops = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data.lower() if lower else data,
            starts,
            stops,
            np.searchsorted(starts, offsets),
        )

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.stops[indices].tolist())
        return [self.data[start:stop] for start, stop in spans]

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each full word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.stops - self.starts
        first_chunk = chunks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(lengths.view(np.uint64) * GOLDEN_RATIO_64 ^ first_chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = chunks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spelled(pending)), np.uint64
        )
        return hashes
