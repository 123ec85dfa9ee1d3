"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()
#: Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "words",
    "size",
    "offset",
    "seed",
    "count",
    "rejected_by",
    "n_words",
    "a.b",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, varied enough that trigrams do not repeat by chance."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows(long_doc_words: int = 30_000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, null and negative IDs, duplicate rows and a duplicate ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, text_of(generate_words(9004, long_doc_words))),
        (9005, "x" * 5000 + " 😀 İK ß\x00z\x85"),
        *[(9006, text_of(generate_words(9006, 70)))] * 3,
        (9006, text_of(generate_words(9007, 70))),
        (None, text_of(generate_words(9008, 70))),
        (None, text_of(generate_words(9006, 70))),
        (None, None),
        (-5, "Solo"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build a table from ``(doc_id, text[, source])`` rows, adding a null ``lang`` and ``CONFLICTING_COLUMNS``."""
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def write_corpus(corpus_dir, rows: list[tuple], n_files: int = 3) -> str:
    """Write the documents round-robin across ``n_files`` Parquet files and return the corpus path."""
    (corpus_dir / "documents.parquet").mkdir()
    for i in range(n_files):
        pq.write_table(
            make_documents_table(rows[i::n_files]),
            corpus_dir / "documents.parquet" / f"{i}.parquet",
        )
    return str(corpus_dir)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
