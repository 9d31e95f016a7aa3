"""Synthetic text data and reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ été Été",
    "no break or\x1cseparator\x85here",
    "nul\0inside 🙂 日本語 é",
    "  padded   both  ends \n",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, edits: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df, *names: str):
    """Add columns named after an operator's own columns to test name collision handling."""
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return sorted(connection.execute(query).fetchall())


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        "01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join(majority_bits), 2)


def components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    groups = {node: {node} for node in ids}
    for left, right in combinations(groups, 2):
        if groups[left] is not groups[right] and has_edge(left, right):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
