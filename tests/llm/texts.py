"""Synthetic text generators, simple tokenization and assertion helpers for the LLM tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SYLLABLES = "ba ko mi tu re sa lo ni pé üb da fe gi hu".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "content",
    "count",
    "size",
    "word",
    "digest",
    "label",
    "position",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of nonsense words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + "." * (i % 11 == 10)
        for i in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate rows and IDs, extreme IDs,
    special characters and very long texts.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ONE"),
        (9006, "É é\u00a0x\u2028y \x00 😀 漢字 e\u0301\x1c\x85z"),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9007, 40)),
        (9007, generate_text(9008, 40)),
        (None, generate_text(9007, 40)),
        (None, generate_text(9009, 40)),
        (None, None),
        (-(2**63), generate_text(9010, 30)),
        (2**63 - 1, generate_text(9010, 30)),
        (9011, generate_text(9011, 60_000)),
        (9012, "x" * 300_000),
    ]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Failure output is truncated."""
    actual_counts = Counter(
        repr(tuple(row.values())) for row in df.toArrow().to_pylist()
    )
    expected_counts = Counter(map(repr, expected))
    surplus, missing = (
        [row[:300] for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not surplus and not missing, f"surplus {surplus}, missing {missing}"


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [CONFLICTING_COLUMNS]
