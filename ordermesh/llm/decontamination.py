"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed by word in a generalized suffix automaton, and every document is
streamed through it. Documents are scanned once and never shuffled, regardless of benchmark size.
The items are hash-partitioned into blocks, tasks build each block's automaton and write it to
shared storage, and each batch of documents is then matched against all blocks.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermesh.llm import arrays
from ordermesh.llm.automaton import Item, SuffixAutomaton
from ordermesh.llm.columns import unpack_row, with_fields
from ordermesh.llm.task_files import AtomicFile, open_input
from ordermesh.llm.words import ALPHANUMERIC, TokenizedTexts
from ordermesh.sources.scratch import Scratch

BLOCK_WORDS = 150_000
# Blocks cached in memory per task, at about 10 MB each. Any others are reloaded for every batch.
RESIDENT_BLOCKS = 24

_SLICE_BYTES = 4 << 20
_SLOTS_PER_WORD = 8
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    window: int = 13,
    item_percent: int = 100,
    document_percent: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Annotate ``docs`` with their matches against a benchmark of ``item_id`` and ``text`` rows.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A word is a
    hit if it is part of a match of ``window`` words, or of ``item_percent`` percent of an item.
    Null and empty texts have no words and match nothing. Duplicate items count once, and an item
    with a null id produces hits but is not listed. Empty input gives empty output, and an empty
    benchmark gives no hits. Task memory scales with the longest text and the longest item, since
    neither is split.

    Returns:
        ``docs`` with these columns added or replaced: ``n_words`` and ``n_hit``; ``spans``, the
        runs of hits as zero-based ``start`` and ``end`` word offsets; ``longest_match`` in words;
        the sorted ``item_ids`` as strings; ``clean_text``, the text without the spans; and
        ``contaminated``, true if there are hits covering at least ``document_percent`` percent of
        the words.
    """
    if window < 1 or not 0 < item_percent <= 100:
        raise ValueError("window must be positive, and item_percent from 1 to 100")
    urls = _store_matchers(benchmark, window, item_percent, block_words, scratch)
    cached_urls = urls[:RESIDENT_BLOCKS]
    uncached_urls = urls[RESIDENT_BLOCKS:]

    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def match_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached = list(map(_Matcher.load, cached_urls))
        for texts in batches:
            for part in arrays.text_slices(texts, _SLICE_BYTES):
                yield _find_matches(
                    texts[part], chain(cached, map(_Matcher.load, uncached_urls))
                )

    hit_count = F.col("n_hit")
    word_count = F.col("n_words")
    return with_fields(docs, match_texts("text")).withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= document_percent * word_count),
        }
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, **limits: int
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the ``text`` of the rest.

    Args:
        limits: passed through to ``find_contamination``.
    """
    packed_df = docs.select("text", F.struct("*").alias("row"))
    clean_df = find_contamination(packed_df, benchmark, scratch, **limits).where(
        "NOT contaminated"
    )
    return unpack_row(clean_df, text=F.col("clean_text"))


def _store_matchers(
    benchmark: DataFrame,
    window: int,
    item_percent: int,
    block_words: int,
    scratch: Scratch,
) -> list[str]:
    """Write a matcher for each block of about ``block_words`` words and return their URLs."""
    base_url = scratch.new_url()

    @F.arrow_udf("array<long>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        return arrays.list_array(words.fingerprints().view(np.int64), words.bounds)

    def write_matcher(block: pa.Table) -> pa.Table:
        filename = f"{block['block'][0]}.matcher"
        rows = block.select(Item._fields).to_pylist()
        with AtomicFile(base_url) as temp_file:
            temp_file.write(pickle.dumps(_Matcher([Item(**row) for row in rows])))
            temp_file.publish(filename)
        return pa.table({"url": [f"{base_url}/{filename}"]})

    items = scratch.keep(
        benchmark.select(F.col("item_id").cast("string").alias("name"), "text")
        .distinct()
        .transform(with_fields, F.struct(tokenize("text").alias("tokens")))
        .where("size(tokens) > 0")
        .withColumn(
            "window",
            F.least(F.lit(window), F.ceil(F.size("tokens") * item_percent / 100)),
        )
        .drop("text")
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.size("tokens"))).first()[0] or 1) / block_words
    )
    bucketed_df = items.withColumn(
        "block", F.pmod(F.xxhash64("name", "tokens"), F.lit(num_blocks))
    )
    urls_df = (
        bucketed_df.repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(write_matcher, "url string")
    )
    return sorted(row.url for row in urls_df.collect())


class _Matcher:
    """Matches texts against the suffix automaton for one block of benchmark items."""

    def __init__(self, items: list[Item]) -> None:
        self.automaton = SuffixAutomaton(items)
        self._shortest = min(item.window for item in items)
        tokens = np.fromiter(
            chain.from_iterable(item.tokens for item in items), np.int64
        )
        # Single-hash Bloom filters over the items' words and bigrams.
        self._words, self._pairs = np.zeros((2, _SLOTS_PER_WORD * len(tokens)), bool)
        word_slots, bigram_slots = self._slots(tokens)
        self._words[word_slots], self._pairs[bigram_slots] = True, True

    @staticmethod
    def load(url: str) -> "_Matcher":
        with open_input(url) as stream:
            return pickle.loads(stream.read())

    def matches(self, tokens: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple]]:
        """Return the matches for each matching text, with end offsets in words within that text.

        A match cannot contain a bigram that is absent from the items, so texts are split at those
        bigrams and only sufficiently long runs are passed to the automaton. A hash collision only
        makes a run longer than necessary.
        """
        word_slots, bigram_slots = self._slots(tokens)
        is_boundary = np.append(~self._pairs[bigram_slots], True)
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(run_bounds)
        is_candidate = (lengths >= self._shortest) & (
            (lengths > 1) | self._words[word_slots[run_bounds[:-1]]]
        )
        starts = run_bounds[:-1][is_candidate]
        stops = run_bounds[1:][is_candidate]
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        matches_by_text = defaultdict(list)
        for text_idx, start, stop in zip(
            text_indices.tolist(), starts.tolist(), stops.tolist()
        ):
            for end, window, length in self.automaton.matches(
                tokens[start:stop].tolist()
            ):
                matches_by_text[text_idx].append(
                    (start + end - int(bounds[text_idx]), window, length)
                )
        return matches_by_text

    def _slots(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash slots for each word and for the bigram ending at that word."""
        words = tokens.view(np.uint64)
        bigrams = np.roll(words, 1) * arrays.GOLDEN_RATIO_64 + words
        num_slots = len(self._words)
        return tuple(
            ((keys >> 32) * num_slots >> 32).view(np.int64) for keys in (words, bigrams)
        )


def _find_matches(texts: pa.Array, matchers: Iterable[_Matcher]) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    tokens = words.fingerprints().view(np.int64)
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    longest_match = defaultdict(int)
    for matcher in matchers:
        for text_idx, matches in matcher.matches(tokens, words.bounds).items():
            ends, windows, lengths = zip(*matches)
            hits = [[end - length, end] for end, (_, length) in zip(ends, windows)]
            spans[text_idx] = _merge_spans(spans[text_idx] + hits)
            item_ids[text_idx] |= matcher.automaton.items_with(set(windows))
            longest_match[text_idx] = max(longest_match[text_idx], *lengths)

    defaults = {"n_hit": 0, "longest_match": 0, "spans": [], "item_ids": []}
    rows = [
        {"n_words": word_count, **defaults}
        for word_count in np.diff(words.bounds).tolist()
    ]
    for text_idx, text_spans in spans.items():
        rows[text_idx] |= {
            "n_hit": sum(end - start for start, end in text_spans),
            "longest_match": longest_match[text_idx],
            "spans": [{"start": start, "end": end} for start, end in text_spans],
            "item_ids": sorted(item_ids[text_idx]),
            "clean_text": _remove_spans(
                texts[text_idx].as_py(), words, text_idx, text_spans
            ),
        }
    return pa.array(rows, _FINDINGS)


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(
    original: str, words: TokenizedTexts, text: int, spans: list[list[int]]
) -> str:
    """Remove each span's bytes from the text, from its first word through its last."""
    start_words, end_words = (np.array(spans) + words.bounds[text]).T
    byte_starts = words.starts[start_words] - words.text_bounds[text]
    byte_ends = words.ends[end_words - 1] - words.text_bounds[text]
    data = original.encode()
    return b"".join(
        data[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, len(data)])
    ).decode()
