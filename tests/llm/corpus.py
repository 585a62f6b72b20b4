"""Edge-case rows for each corpus table, and shared test helpers."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CLASHING_COLUMNS = (
    "row",
    "score",
    "spans",
    "fingerprint",
    "digest",
    "length",
    "tile",
    "node",
    "host",
    "found",
    "kind",
)

# The email address and password below are fake test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "1234 5678 -- !!",
    "ÉTÉ İstanbul ΟΔΟΣ straße 語言 🙂 é \x00 a b c",
    "a <|endoftext|> b  <|startoftext|>c ~ d~ it's  'll",
    "🙂 write to nobody@example.com, password = 'made-up-1'",
    "x" * 30_000,
    "ha " * 5_000,
    " ".join(f"word{i % 997}, and {i}." for i in range(20_000)),
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 9000 + i, "text": text, "lang": "en" if i < 2 else None}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": 900, "text": None},
        {"item_id": 901, "text": "?!"},
        {"item_id": 902, "text": "TWO, words"},
        {"item_id": 902, "text": "TWO, words"},
        {"item_id": 1000, "text": "two words"},
        {"item_id": None, "text": "ha " * 30},
    ],
    "labels": [
        {"doc_id": 9000, "toxic": 0},
        {"doc_id": 9003, "toxic": None},
        {"doc_id": None, "toxic": 1},
        {"doc_id": -1, "toxic": 1},
    ],
    "pages": [
        {"page_id": 900, "url": None, "html": "<p>No address"},
        {"page_id": 901, "url": "https://a.example/", "html": None},
        {"page_id": 902, "url": "not a url", "html": ""},
    ],
    "embeddings": [{"vec_id": 900, "embedding": None, "label": 1}],
}


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is provided."""
    texts = pa.array(list(texts), pa.string())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids or range(len(texts)), pa.int64()), "text": texts}
        )
    )


def collect_by_id(df: DataFrame, value_col: str, id_col: str = "doc_id") -> dict:
    return dict(df.select(id_col, value_col).collect())


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def extract_span_values(
    spans_df: DataFrame, texts: list[str | None]
) -> list[list[tuple[str, str]]]:
    """Return the (kind, substring) of every span in each text, using the text's index as its ``doc_id``."""
    spans = collect_by_id(spans_df, "spans")
    return [
        [(span.kind, text[span.start : span.end]) for span in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
