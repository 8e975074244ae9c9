from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermesh.sources.scratch import get_shared_folder
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    edge_case_rows,
    generate_text,
)
from tests.support.inspection import files_of

QUESTION = generate_text(500, 14)


def write_folder(folder, rows):
    ids, texts = (
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(["int64", "string"])
    )
    lengths = pa.array([text and len(text) or 0 for _, text in rows], pa.int64())
    tables = {
        "documents": {"doc_id": ids, "text": texts, "n_chars": lengths},
        "labels": {"doc_id": range(40), "quality": [1] * 40},
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(80)]
    rows_to_drop = [
        (100, generate_text(100, 100).replace(" ", "### ")),
        (101, None),
        (102, f"{generate_text(1, 100)} ba"),
        (103, f"{generate_text(103, 50)} {QUESTION}"),
        clean_rows[0],
    ]
    # The email address is synthetic test data.
    rows_to_modify = [
        (110, f"{QUESTION} {generate_text(110, 400)}"),
        (111, f"{generate_text(111, 100)} ba@example.com"),
    ]
    files_before = set(Path(get_shared_folder(spark)).rglob("*.parquet"))
    result = corpus_pipeline.run(
        spark, write_folder(tmp_path, clean_rows + rows_to_drop + rows_to_modify)
    )

    rows = sorted(result.collect())
    assert [(row.doc_id, row.text) for row in rows[:-1]] == [
        *clean_rows,
        (110, f" {generate_text(110, 400)}"),
    ]
    assert (
        rows[-1].doc_id == 111
        and "@" in rows[-1].text
        and "example" not in rows[-1].text
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) > 0 for row in rows)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert set(
        Path(get_shared_folder(spark)).rglob("*.parquet")
    ) - files_before == files_of(result)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, docs_of, tmp_path, name
):
    docs = docs_of(
        edge_case_rows(),
        [*CONFLICTING_COLUMNS, "decoded", "spans", "kept", "n_replaced"],
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_folder(tmp_path, []))
    assert result.drop("ids", "n_tokens", "lossless").dtypes == docs.dtypes
    assert_extra_columns_preserved(result)
    assert 0 < len(result.collect()) <= len(edge_case_rows())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []


def test_cli_rejects_publicly_known_surrogate_secret(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="surrogate.secret"):
        corpus_pipeline.main(str(tmp_path), str(tmp_path / "tokens"))
