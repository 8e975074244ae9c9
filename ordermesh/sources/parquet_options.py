"""Parquet writer options that enable data skipping on read."""

ROW_GROUP_ROWS = 65_536
PAGE_ROWS = 1_024
# For large tables that consist mostly of hex ids, which Snappy cannot compress.
DENSE_CODEC = "zstd"


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return options that write per-row-group Bloom filters for ``columns``, sorted or not.

    Point lookups then skip non-matching row groups, with a false positive rate of about 0.1%.
    """
    return {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.bloom.filter.max.bytes": str(2 * ROW_GROUP_ROWS),
        "parquet.bloom.filter.adaptive.enabled": "true",
    } | {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}


def small_page_options() -> dict[str, str]:
    """Return options that let range scans on the sort column also skip pages within row groups."""
    return {"parquet.page.row.count.limit": str(PAGE_ROWS)}
