import gzip
import hashlib
import re
import zlib
from itertools import pairwise

import pytest

from ordermesh.llm.warc import read_archive, write_archive
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_rows,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def pages_of(docs_of):
    def build(rows, **options):
        # The synthetic URL contains a CRLF to test header injection.
        url = (
            "if(doc_id % 2 = 0, 'http://example.com/é\\r\\nWARC-Type: x', NULL) AS url"
        )
        pages = docs_of(rows, CONFLICTING_COLUMNS, **options).selectExpr("*", url)
        return pages.withColumnsRenamed({"doc_id": "page_id", "text": "html"})

    return build


def read_warc_files(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip(spark, pages_of, scratch, tmp_path):
    rows = edge_case_rows() + [(1, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n")]
    write_archive(pages_of(rows), str(tmp_path), scratch, min_shards=4)
    records = read_archive(spark, str(tmp_path)).collect()
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(rows)
    actual = [
        (r.page_id, payloads[r.original_id or r.record_id].decode()) for r in records
    ]
    assert sorted(actual, key=repr) == sorted(
        ((n, html or "") for n, html in rows), key=repr
    )


def test_only_long_duplicate_payloads_become_revisit_records(
    spark, pages_of, scratch, tmp_path
):
    long, short = "é" * 50, "s" * 99
    rows = [(7, long), (None, long), (-2, long), (-2, long), (4, short), (5, short)]
    write_archive(pages_of(rows), str(tmp_path), scratch, min_shards=3)
    records = read_archive(spark, str(tmp_path))
    assert_rows(
        records.select("page_id", "record_type"),
        [(n, "response") for n in (-2, 4, 5)] + [(n, "revisit") for n in (-2, 7, None)],
    )


def parse_gzip_members(data):
    """Yield each gzip member's compressed size, headers and block without using read_archive."""
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        raw_headers, _, rest = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and rest[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(rest[:-4]).hexdigest()}"
        )
        yield len(data) - len(decompressor.unused_data), headers, rest[:-4]
        data = decompressor.unused_data


def test_archive_matches_reference(pages_of, scratch, tmp_path):
    rows = [
        (n * 37 % 101, generate_text(n % 23, 3 * (n % 23)) or None) for n in range(90)
    ]
    expected, id_by_payload = [], {}
    for page_id, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        fields = (
            ("response", payload, None)
            if first_id == page_id
            else ("revisit", b"", first_id)
        )
        expected.append(
            (page_id, f"sha256:{hashlib.sha256(payload).hexdigest()}", *fields)
        )

    write_archive(
        pages_of(rows), str(tmp_path), scratch, file_bytes=4_000, min_shards=1
    )
    files = [
        list(parse_gzip_members(data)) for data in read_warc_files(tmp_path).values()
    ]
    actual, page_ids = [], {None: None}
    for _, headers, block in (member for file in files for member in file[1:]):
        page_id = page_ids[headers["WARC-Record-ID"]] = int(headers["Page-ID"])
        payload = block.partition(b"\r\n\r\n")[2]
        first_id = page_ids[headers.get("WARC-Refers-To")]
        digest = headers["WARC-Payload-Digest"]
        record_type = headers["WARC-Type"]
        actual.append((page_id, digest, record_type, payload, first_id))
    assert actual == expected and len(files) > 5
    for file, next_file in pairwise(files):
        size = sum(member[0] for member in file)
        assert size <= 4_000 < size + next_file[1][0]


def test_files_roll_over_in_id_order_and_are_deterministic(pages_of, scratch, tmp_path):
    rows = [(n, generate_text(n % 70, 120)) for n in range(-20, 80)]
    options = {"file_bytes": 5_000, "min_shards": 4}
    manifest = write_archive(pages_of(rows), f"{tmp_path}/a", scratch, **options)
    write_archive(
        pages_of(rows[::-1], partitions=1), f"{tmp_path}/b", scratch, **options
    )

    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert len(files) > 8 and max(map(len, files.values())) <= 5_000
    assert collect_sorted_rows(manifest, "file", "bytes", "sha256") == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    decompressed = gzip.decompress(b"".join(files.values()))
    assert [int(n) for n in re.findall(rb"\r\nPage-ID: (\S+)", decompressed)] == [
        *range(-20, 80)
    ]
    assert not list(tmp_path.rglob("*draft*"))


def test_rerun_finishes_interrupted_write_and_leaves_complete_archive_unchanged(
    spark, pages_of, scratch, tmp_path, monkeypatch
):
    def fail_move(*_args):
        raise OSError("stop made up for the test")

    pages = pages_of((n, generate_text(n, 30)) for n in range(20))
    root = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("ordermesh.sources.files.Folder.move", fail_move)
        write_archive(pages, root, scratch, min_shards=2)
    assert not (tmp_path / "manifest").exists()

    original_files = read_warc_files(tmp_path)
    write_archive(pages, root, scratch, min_shards=2)
    write_archive(pages_of([(99, "other")]), root, scratch)
    assert read_warc_files(tmp_path) == original_files
    assert read_archive(spark, root).count() == 20


def test_detects_corrupted_payload(spark, pages_of, scratch, tmp_path):
    write_archive(pages_of([(1, "intact")]), str(tmp_path), scratch)
    [(name, data)] = read_warc_files(tmp_path).items()
    # Simulate payload corruption.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"intact", b"broken"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_rejects_valid_file_that_does_not_match_manifest(
    spark, pages_of, scratch, tmp_path
):
    for name in ("ours", "theirs"):
        write_archive(pages_of([(1, name)]), str(tmp_path / name), scratch)
    [name], [data] = (
        read_warc_files(tmp_path / "ours"),
        read_warc_files(tmp_path / "theirs").values(),
    )
    (tmp_path / "ours" / name).write_bytes(data)
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path / "ours")).collect()


def test_empty_input_writes_empty_archive(spark, pages_of, scratch, tmp_path):
    assert write_archive(pages_of([]), str(tmp_path), scratch).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
