import random
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermesh.frames import union_all
from ordermesh.llm import repeats
from ordermesh.llm.repeats import SuffixIndex, remove_spans, remove_repeats
from ordermesh.llm.suffix_arrays import SuffixArrays, merge_streams
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
    generate_text,
)
from tests.support.inspection import inject_task_failure


def reference_repeats(rows, window=50):
    """Yield each row's ID, removed spans and kept bytes by brute-force lookup of every window."""
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"\1" * window
        spans = [
            {"start": m.start(), "end": m.end()} for m in re.finditer(b"\1+", mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def make_overlapping_texts(count):
    """Generate rows whose texts share roughly window-sized substrings and periodic patterns."""
    rng = random.Random(6)
    texts = [
        generate_text(0, 80),
        "ab" * 60 + "\0" * 70,
        "-" * 49,
        "-" * 50,
        "abcdefg " * 30,
    ]
    while len(texts) < count:
        fragments = [generate_text(len(texts), rng.randint(0, 12))]
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            fragments.append(source[start : start + rng.randint(40, 90)])
        texts.append("".join(rng.sample(fragments, 4)))
    return list(zip(rng.choices(range(count), k=count), texts))


@pytest.mark.parametrize(("window", "batches"), [(50, 4), (50, 1), (20, 6)])
def test_remove_repeats_matches_reference(docs_of, scratch, window, batches):
    rows = (
        make_overlapping_texts(400)
        + edge_case_rows()
        + [(9500, "y" + generate_text(9011, 60_000)), (8000, "x" * 50)]
    )
    deduped_df = remove_repeats(
        docs_of(rows, [*CONFLICTING_COLUMNS, "kept", "data", "runs"]),
        scratch,
        window,
        batches,
    )
    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"), reference_repeats(rows, window)
    )
    assert_extra_columns_preserved(deduped_df)


def test_equal_sized_levels_merge_across_runs(spark, docs_of, scratch, tmp_path):
    rows = make_overlapping_texts(140)
    spans = []
    level_sizes = []
    docs = docs_of(rows)
    for batch in range(7):
        index = SuffixIndex(spark, str(tmp_path), shards=3 + batch)
        spans.append(index.add(docs.filter(f"doc_id DIV 20 = {batch}"), scratch))
        level_sizes.append(list(index.levels.values()))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    deduped_df = remove_spans(docs, union_all(spans))
    assert_rows(deduped_df.select("doc_id", "removed", "kept"), reference_repeats(rows))


def make_rows_with_common_line(ids):
    line = "This text may be copied under the terms of a licence made up for the test."
    return [
        (n, f"{generate_text(n, 12)} {line} {generate_text(n + 10**6, 12)}")
        for n in ids
    ]


def test_common_line_does_not_cause_shard_skew(spark, docs_of, tmp_path):
    rows = make_rows_with_common_line(range(10_000))
    num_shards = 500
    hot_anchors = SuffixIndex(spark, str(tmp_path), num_shards)._hot_with(docs_of(rows))
    ids, texts = zip(*rows)
    batch = pa.record_batch({"doc_id": ids, "content": ids, "text": texts})

    def compute_skew(anchors):
        shard_loads = Counter()
        for output_batch in repeats._BatchIndexer(
            SuffixArrays(50), num_shards, sorted(anchors)
        ).deal([batch]):
            for row in output_batch.to_pylist():
                shard_loads[row["shard"]] += int.from_bytes(row["records"][:4])
        return max(shard_loads.values()) / statistics.median(shard_loads.values())

    assert compute_skew(hot_anchors) < 5 < 20 < compute_skew([])


def test_newly_hot_anchor_matches_previously_indexed_windows(
    spark, docs_of, scratch, tmp_path
):
    small_batch, skewed_batch = make_rows_with_common_line(
        range(20)
    ), make_rows_with_common_line(range(100, 1_600))
    skewed_batch += [(2_000 + n, text[40:]) for n, text in small_batch[:10]]
    last_batch = [
        (3_000 + n, text[:-40]) for n, text in small_batch[10:] + skewed_batch[:10]
    ]
    spans, hot_counts = [], []
    for rows in (small_batch, skewed_batch, last_batch):
        index = SuffixIndex(spark, str(tmp_path), shards=12)
        spans.append(index.add(docs_of(rows), scratch))
        hot_counts.append(len(index.hot))
    assert 0 == hot_counts[0] < hot_counts[1] == hot_counts[2]
    deduped_df = remove_spans(
        docs_of(small_batch + skewed_batch + last_batch), union_all(spans)
    )
    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"),
        reference_repeats(small_batch + skewed_batch + last_batch),
    )


def test_failed_batch_leaves_index_unchanged_and_merged_levels_are_deleted(
    spark, docs_of, scratch, tmp_path
):
    index = SuffixIndex(spark, str(tmp_path), shards=2)
    index.add(docs_of([(1, generate_text(1, 30))]), scratch)
    with pytest.raises(Exception, match="made up"):
        index.add(inject_task_failure(docs_of([(2, generate_text(2, 30))])), scratch)
    assert SuffixIndex(spark, str(tmp_path), shards=2).levels == index.levels
    assert index.add(docs_of([(2, generate_text(2, 30))]), scratch).isEmpty()
    assert not index.search(docs_of([(3, generate_text(1, 30))]), scratch).isEmpty()
    assert len(list(tmp_path.glob("level-*"))) == 1


def test_merge_streams_is_independent_of_chunk_boundaries():
    rng = random.Random(7)
    for _ in range(200):
        arrays = [
            np.array(sorted(rng.sample(range(30), rng.randint(4, 20))))
            for _ in range(2)
        ]
        streams = [iter(np.array_split(array, rng.randint(1, 4))) for array in arrays]
        assert list(np.concatenate(list(merge_streams(*streams)))) == list(
            np.union1d(*arrays)
        )


def test_handles_empty_input_and_texts_shorter_than_window(docs_of, scratch):
    assert remove_repeats(docs_of([]), scratch).collect() == []
    deduped_df = remove_repeats(docs_of([(1, None), (1, "short")]), scratch)
    assert_rows(deduped_df.select("kept"), [(b"",), (b"short",)])
