"""Sparse suffix arrays for exact, byte-level detection of duplicate fixed-length windows.

Each window has an *anchor* (minimizer): its 16-byte substring with the lowest hash. Equal windows
have the same anchor at the same *shift* from their start, and adjacent windows usually share an
anchor (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Only the suffixes at anchors are therefore indexed, about one in 18 for 50-byte windows.

An *entry* stores such a suffix up to the end of its windows, then the preceding bytes they cover,
then their minimum and maximum shift. Entries can be compared without the source text, so arrays can
be partitioned by anchor across any number of machines and merged like sorted files. A skewed anchor
shared by many texts can be expanded to one entry per window and partitioned by the full entry.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ordermesh.llm import arrays

ANCHOR_BYTES = 16

# Byte range ``start`` to ``end`` in the text identified by its document id and content hash.
SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("content", "i8"), ("start", "i4"), ("end", "i4")]
)

_PIECE_WINDOWS = 1 << 18
_MIN_INT64 = np.iinfo(np.int64).min


@dataclass(frozen=True)
class SuffixArrays:
    """Suffix array operations for a fixed ``window`` length.

    An array consists of *records* sorted by ``entry``. Each record also stores the entry's location:
    its text, its byte offset (``at``), and how many ``more`` bytes its periodic repeats extend over.
    """

    window: int

    def __post_init__(self) -> None:
        if not 0 < self._reach <= 255:
            raise ValueError(
                f"windows must have {ANCHOR_BYTES + 1} to {ANCHOR_BYTES + 255} bytes"
            )

    @cached_property
    def entry(self) -> np.dtype:
        return np.dtype(f"S{self.window + self._reach + 2}")

    @cached_property
    def record(self) -> np.dtype:
        location_fields = [
            ("doc_id", "i8"),
            ("content", "i8"),
            ("at", "i4"),
            ("more", "i4"),
        ]
        return np.dtype([("entry", self.entry), *location_fields])

    @property
    def _reach(self) -> int:
        return self.window - ANCHOR_BYTES

    def build(
        self,
        data: bytes,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        content_hashes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield bounded-size suffix arrays that together cover all windows of the packed texts."""
        padded = bytes(self._reach) + data + bytes(self.window)
        words = arrays.sliding_uint64_view(padded)[self._reach :]
        contexts = sliding_window_view(
            np.frombuffer(padded, np.uint8), self._reach + self.window
        )
        # Runs of windows also break at each text boundary and after the start of its last window.
        breaks = np.sort(np.concatenate([bounds, bounds - self.window + 1]))

        for start in range(0, len(data), _PIECE_WINDOWS):
            stop = min(start + _PIECE_WINDOWS, len(data))
            anchors = self._anchors(words[start : stop + self._reach + 8])
            chunk_breaks = breaks[slice(*np.searchsorted(breaks, [start, stop]))]
            runs = np.sort(
                np.concatenate([arrays.run_bounds(anchors) + start, chunk_breaks])
            )
            text_idx = np.searchsorted(bounds, runs[:-1], "right") - 1
            valid = (np.diff(runs) > 0) & (
                runs[:-1] + self.window <= bounds[text_idx + 1]
            )
            first = runs[:-1][valid]
            last = runs[1:][valid] - 1
            text_idx = text_idx[valid]
            offsets = anchors[first - start].astype(np.int64) + start

            records = np.zeros(len(offsets), self.record)
            records["entry"] = self._entries(
                contexts[offsets], offsets - last, offsets - first
            )
            records["doc_id"], records["content"] = (
                doc_ids[text_idx],
                content_hashes[text_idx],
            )
            records["at"] = offsets - bounds[text_idx]
            yield self._fold_periodic(self.merge([records]))

    def merge(self, parts: Iterable[np.ndarray]) -> np.ndarray:
        """Merge record arrays into one sorted array. The stable sort exploits presorted input."""
        raw_dtype = f"V{self.record.itemsize}"
        records = np.concatenate([part.view(raw_dtype) for part in parts]).view(
            self.record
        )
        return records.take(np.argsort(records["entry"], kind="stable"))

    def anchor_keys(self, entries: np.ndarray) -> np.ndarray:
        """Hash the anchor of each entry."""
        high, low = self._anchor_words(entries)
        return arrays.mix64(arrays.mix64(high) + low).view(np.int64)

    def entry_keys(self, entries: np.ndarray) -> np.ndarray:
        """Hash all bytes of each entry."""
        num_words = -(-self.entry.itemsize // 8)
        columns = (
            entries.astype(f"S{8 * num_words}").view(np.uint64).reshape(-1, num_words).T
        )
        return reduce(lambda acc, word: arrays.mix64(acc + word), columns, 0).view(
            np.int64
        )

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Expand records into an array with one record per window. Equal windows get equal entries."""
        entries = self._bytes(records["entry"])
        min_shift, max_shift = entries[:, -2:].T.astype(np.int64)
        bounds = arrays.lengths_to_bounds(max_shift - min_shift + 1)
        rows = arrays.element_row_indices(bounds)
        shifts = min_shift[rows] + arrays.places(bounds)
        contexts = np.hstack([entries[:, self.window : -2], entries[:, : self.window]])
        expanded = records.take(rows)
        expanded["entry"] = self._entries(contexts[rows], shifts, shifts)
        return self.merge([expanded])

    def as_earliest(self, entries: np.ndarray) -> np.ndarray:
        """Convert stored entries to records whose sentinel id precedes every document."""
        records = np.zeros(len(entries), self.record)
        records["entry"], records["doc_id"] = entries, _MIN_INT64
        return records

    def settle_copies(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate by entry: return the earliest document's records and the duplicates' spans."""
        is_later = _exceeds_run_min(
            records["doc_id"], arrays.run_bounds(records["entry"])
        )
        duplicates = records.compress(is_later)
        min_shift, max_shift = self._bytes(duplicates["entry"])[:, -2:].T
        return records.compress(~is_later), self._spans(
            duplicates, min_shift, max_shift
        )

    def scan(self, records: np.ndarray) -> np.ndarray:
        """Return the spans of all windows that also occur in an earlier document of the array."""
        runs = arrays.run_bounds(*self._anchor_words(records["entry"]))
        is_later = _exceeds_run_min(records["doc_id"], runs)
        records = records.compress(_run_has_flag(is_later, runs))

        entries = self._bytes(records["entry"])
        min_shift = np.full(len(records), self._reach + 1)
        max_shift = np.full(len(records), -1)
        for shift in range(self._reach + 1):
            rows = np.flatnonzero((entries[:, -2] <= shift) & (shift <= entries[:, -1]))
            suffix = entries[rows, : self.window - shift]
            prefix = entries[rows, -2 - shift : -2]
            windows = np.hstack([suffix, prefix]).view(f"S{self.window}").ravel()
            order = np.argsort(windows, kind="stable")
            rows = rows[order]
            rows = rows[
                _exceeds_run_min(
                    records["doc_id"][rows], arrays.run_bounds(windows[order])
                )
            ]
            min_shift[rows], max_shift[rows] = np.minimum(min_shift[rows], shift), shift
        matched = max_shift >= 0
        return self._spans(
            records.compress(matched), min_shift[matched], max_shift[matched]
        )

    def merge_scan(
        self, records: np.ndarray, level: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the spans of all windows in ``records`` that also occur in a sorted entry stream."""
        anchors = records["entry"].astype(f"S{ANCHOR_BYTES}")
        for entries in level:
            stored = entries.astype(anchors.dtype)
            start = anchors.searchsorted(stored[0])
            stop = anchors.searchsorted(stored[-1], "right")
            combined = np.concatenate([stored, anchors[start:stop]])
            order = np.argsort(combined, kind="stable")
            runs = arrays.run_bounds(*self._anchor_words(combined[order]))
            is_stored = order < len(stored)
            matches = order[
                _run_has_flag(is_stored, runs) & _run_has_flag(~is_stored, runs)
            ]

            stored_records = self.as_earliest(entries[matches[matches < len(stored)]])
            new_records = records.take(
                matches[matches >= len(stored)] - len(stored) + start
            )
            remaining, spans = self.settle_copies(
                self.merge([stored_records, new_records])
            )
            yield spans
            yield self.scan(remaining)

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset: the leftmost position with the lowest hash."""
        words = words.copy()
        keys = words[:-8] * arrays.GOLDEN_RATIO_64
        keys += words[8:]
        keys *= arrays.GOLDEN_RATIO_64
        offset_mask = np.uint64(2 * _PIECE_WINDOWS - 1)
        keys &= ~offset_mask
        keys |= np.arange(len(keys), dtype=np.uint64)
        covered = 1
        while covered <= self._reach:
            step = min(covered, self._reach + 1 - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return keys & offset_mask

    def _entries(
        self, contexts: np.ndarray, min_shift: np.ndarray, max_shift: np.ndarray
    ) -> np.ndarray:
        """Build entries from the bytes around each anchor, zeroing those that no window covers."""
        shifts = np.arange(self._reach + 1)[:, None]
        suffix_mask = (np.arange(self.window) < self.window - shifts).view(np.uint8)
        prefix_mask = (np.arange(self._reach) >= self._reach - shifts).view(np.uint8)
        entries = np.empty((len(contexts), self.entry.itemsize), np.uint8)
        entries[:, : self.window] = contexts[:, self._reach :] * suffix_mask.take(
            min_shift, axis=0
        )
        entries[:, self.window : -2] = contexts[:, : self._reach] * prefix_mask.take(
            max_shift, axis=0
        )
        entries[:, -2], entries[:, -1] = min_shift, max_shift
        return entries.view(self.entry).ravel()

    def _fold_periodic(self, records: np.ndarray) -> np.ndarray:
        """Collapse entries that repeat within a window length (e.g. a row of dashes) to one record."""
        is_gap = (
            np.abs(np.diff(records["at"], prepend=0) - self.window / 2)
            > self.window / 2
        )
        group_keys = (
            records["entry"],
            records["doc_id"],
            records["content"],
            np.cumsum(is_gap),
        )
        runs = arrays.run_bounds(*group_keys)
        collapsed = records.take(runs[:-1])
        collapsed["more"] = records["at"][runs[1:] - 1] - collapsed["at"]
        return collapsed

    def _spans(
        self, records: np.ndarray, min_shift: np.ndarray, max_shift: np.ndarray
    ) -> np.ndarray:
        """Return one span per shift range; its windows overlap because all contain the anchor."""
        spans = np.empty(len(records), SPAN_DTYPE)
        spans["doc_id"], spans["content"] = records["doc_id"], records["content"]
        spans["start"] = records["at"] - max_shift
        spans["end"] = records["at"] + records["more"] - min_shift + self.window
        return spans

    def _bytes(self, entries: np.ndarray) -> np.ndarray:
        return (
            np.ascontiguousarray(entries)
            .view(np.uint8)
            .reshape(-1, self.entry.itemsize)
        )

    @staticmethod
    def _anchor_words(entries: np.ndarray) -> np.ndarray:
        return entries.astype(f"S{ANCHOR_BYTES}").view(np.uint64).reshape(-1, 2).T


def merge_streams(
    left: Iterator[np.ndarray], right: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Merge and deduplicate two streams of sorted, distinct entries, buffering one chunk of each."""
    left_chunk = next(left, None)
    right_chunk = next(right, None)
    while left_chunk is not None and right_chunk is not None:
        if right_chunk[-1] < left_chunk[-1]:
            left, right, left_chunk, right_chunk = right, left, right_chunk, left_chunk
        split_idx = np.searchsorted(right_chunk, left_chunk[-1], "right")
        yield distinct(
            np.sort(
                np.concatenate([left_chunk, right_chunk[:split_idx]]), kind="stable"
            )
        )
        left_chunk = next(left, None)
        right_chunk = (
            right_chunk[split_idx:]
            if split_idx < len(right_chunk)
            else next(right, None)
        )
    for chunk, stream in [(left_chunk, left), (right_chunk, right)]:
        if chunk is not None:
            yield chunk
            yield from stream


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[arrays.run_bounds(sorted_values)[:-1]]


def _exceeds_run_min(doc_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum of their run."""
    return doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))


def _run_has_flag(flags: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose run has at least one flag set."""
    return np.repeat(np.logical_or.reduceat(flags, runs[:-1]), np.diff(runs))
