"""Toxicity features from comparing compressed window sizes under two zstandard dictionaries.

A window is a single word: toxic words are a tiny fraction of a toxic document, and in a longer
window the few bytes they save are lost in noise. For the same reason, each dictionary is trained on
its class's discriminative windows. Training on whole documents would fill both with common words.
"""

import heapq
import math
import string
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from statistics import median

import zstandard

# Words longer than this are split into overlapping windows.
WINDOW_BYTES = 32
# Number of top-scoring windows per text used as features.
NUM_EVIDENCE_FEATURES = 2

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Zstandard stores very short inputs uncompressed and skips match search near the end of the input.
_PADDING = b"\0" * 32
_WINDOW_CACHE_SIZE = 500_000

_MIN_STEM_LENGTH = 4
# A window or stem only gains support above this ratio of toxic to non-toxic document frequency.
_MIN_ENRICHMENT = 4
# A stem must occur in enough toxic texts to be statistically significant at this level.
_SIGNIFICANCE_LEVEL = 0.002
_COVERED_TEXT_WEIGHT = 0.4
_COMMON_WINDOWS = 50
_MINING_ROUNDS, _MINED_PER_ROUND = 20, 100
# Compressed lengths are whole bytes, so a one-byte difference may be rounding error.
_ROUNDING_BYTES = 1


def extract_windows(text: str) -> set[bytes]:
    """Return the distinct windows of a text, lowercased and without ASCII punctuation."""
    windows = set(text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split())
    if max(map(len, windows), default=0) <= WINDOW_BYTES:
        return windows
    step = WINDOW_BYTES // 2
    return {
        word[start : start + WINDOW_BYTES]
        for word in windows
        for start in range(0, max(len(word) - step, 1), step)
    }


class MarginScorer:
    """Scores windows by margin: the bytes the toxic dictionary saves over the non-toxic one."""

    def __init__(self, toxic: bytes, non_toxic: bytes):
        self._toxic = _make_compressed_length_fn(toxic)
        self._ordinary = _make_compressed_length_fn(non_toxic)
        self._overhead = self._toxic(b"\3") - 1
        self._neutral: set[bytes] = set()

    def evidence(self, text: str) -> list[int]:
        """Return a text's largest window margins in descending order, floored at 0."""
        if len(self._neutral) > _WINDOW_CACHE_SIZE:
            self._neutral.clear()
        margins = [0] * NUM_EVIDENCE_FEATURES
        for window in extract_windows(text) - self._neutral:
            if (margin := self.of(window)) > 0:
                margins.append(margin)
            else:
                self._neutral.add(window)
        return sorted(margins, reverse=True)[:NUM_EVIDENCE_FEATURES]

    def of(self, window: bytes) -> int:
        """Return a window's margin, or 0 if the toxic dictionary doesn't compress it at all."""
        length = self._toxic(window)
        return (
            self._ordinary(window) - length
            if length < len(window) + self._overhead
            else 0
        )


def train_dictionaries(
    toxic: Sequence[str], non_toxic: Sequence[str]
) -> tuple[bytes, bytes]:
    """Train the toxic and non-toxic dictionaries and return their raw contents.

    The non-toxic dictionary is seeded with the most frequent windows. Each round of hard negative
    mining then adds non-toxic windows that the toxic dictionary still compresses better.
    """
    non_toxic_counts = Counter()
    for text in non_toxic:
        non_toxic_counts.update(extract_windows(text))
    toxic_windows = _select_discriminative_windows(
        toxic, non_toxic_counts, odds=max(len(toxic), 1) / max(len(non_toxic), 1)
    )
    toxic_content = _build_dictionary_content(toxic_windows)
    candidates = sorted(non_toxic_counts.keys() - toxic_windows)
    non_toxic_windows = set(
        heapq.nlargest(_COMMON_WINDOWS, candidates, key=non_toxic_counts.get)
    )
    for _ in range(_MINING_ROUNDS):
        get_margin = MarginScorer(
            toxic_content, _build_dictionary_content(non_toxic_windows)
        ).of
        margins = {
            w: margin for w in candidates if (margin := get_margin(w)) > _ROUNDING_BYTES
        }
        candidates = sorted(margins, key=margins.get, reverse=True)
        non_toxic_windows.update(candidates[:_MINED_PER_ROUND])
        del candidates[:_MINED_PER_ROUND]
    return toxic_content, _build_dictionary_content(non_toxic_windows)


def _select_discriminative_windows(
    toxic: Sequence[str], non_toxic_counts: Counter, odds: float
) -> set[bytes]:
    """Select windows that distinguish toxic texts, using greedy set cover.

    Windows are grouped by shared prefix (stem). A stem's support is the total weight of the toxic
    texts containing it, minus a penalty per occurrence in a non-toxic text. Near-duplicates share
    one unit of weight; otherwise all their rare words would look toxic. Texts already covered by
    enough windows are down-weighted. ``odds`` is the ratio of toxic to non-toxic examples.
    """
    penalty = _MIN_ENRICHMENT * odds
    min_support = math.log(_SIGNIFICANCE_LEVEL, odds / (1 + odds))
    postings = defaultdict(list)
    for text_id, text in enumerate(toxic):
        for window in extract_windows(text):
            postings[window].append(text_id)
    candidates = {
        window
        for window, text_ids in postings.items()
        if len(text_ids) > penalty * non_toxic_counts[window]
    }
    # Most of a text's rare words occur only in its near-duplicates, so their median document
    # frequency estimates the duplicate count.
    duplicate_counts = [
        median(
            [
                len(postings[window])
                for window in extract_windows(text)
                if window not in non_toxic_counts
            ]
            or [1]
        )
        for text in toxic
    ]
    vocab = sorted(postings.keys() | non_toxic_counts.keys())
    non_toxic_cumsum = [0, *accumulate(non_toxic_counts[window] for window in vocab)]
    toxic_cumsum = [0, *accumulate(len(postings.get(window, ())) for window in vocab)]

    stem_ranges = set()
    for index, window in enumerate(vocab):
        if window in candidates:
            stem_ranges.add((index, index + 1))
            for length in range(_MIN_STEM_LENGTH, len(window) + 1):
                stem = window[:length]
                stem_ranges.add(
                    (bisect_left(vocab, stem), bisect_left(vocab, stem + b"\xff"))
                )

    def compute_support(toxic_weight: float, start: int, stop: int) -> float:
        return toxic_weight - penalty * (
            non_toxic_cumsum[stop] - non_toxic_cumsum[start]
        )

    queue = [
        (
            -compute_support(toxic_cumsum[stop] - toxic_cumsum[start], start, stop),
            stop - start,
            start,
            stop,
        )
        for start, stop in stem_ranges
    ]
    heapq.heapify(queue)
    selected, cover_counts = set(), Counter()
    while queue and -queue[0][0] >= min_support:
        neg_upper_bound, size, start, stop = heapq.heappop(queue)
        new_windows = candidates.intersection(vocab[start:stop]) - selected
        text_ids = [text_id for window in new_windows for text_id in postings[window]]
        weights = (
            (1 if cover_counts[i] < NUM_EVIDENCE_FEATURES else _COVERED_TEXT_WEIGHT)
            / duplicate_counts[i]
            for i in set(text_ids)
        )
        support = compute_support(math.fsum(weights), start, stop)
        if support < -neg_upper_bound:
            heapq.heappush(queue, (-support, size, start, stop))
        else:
            selected.update(new_windows)
            cover_counts.update(text_ids)
    return selected


def _frame_window(window: bytes) -> bytes:
    """Wrap a window in spaces and add a checksum so exact matches save more than partial ones."""
    return b" %b %b" % (window, zlib.crc32(window).to_bytes(4))


def _build_dictionary_content(windows: Iterable[bytes]) -> bytes:
    return b"".join([b"\1" * 8, *map(_frame_window, sorted(windows)), b"\1" * 16])


def _make_compressed_length_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function computing a window's compressed length with ``content`` as dictionary."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=8,
        hash_log=14,
        chain_log=16,
        window_log=14,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda window: len(compress(b"\2" + _frame_window(window) + _PADDING))
