"""Helpers for small test corpora. All words, insults and credentials in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
INSULTS = ["zorgawit", "zorgaface", "zorgaling", "xyrdle"]

DOCS_SCHEMA = "doc_id long, text string"


def generate_words(draw: random.Random, num_words: int) -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(num_words)
    ]


def prose(draw: random.Random, num_words: int) -> str:
    return " ".join(generate_words(draw, num_words))


def replace_random_words(draw: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word replacements."""
    words = text.split()
    for replacement in generate_words(draw, num_edits):
        words[draw.randrange(len(words))] = replacement
    return " ".join(words)


def insulting(draw: random.Random, text: str) -> str:
    """Insert two insults, plus one per 40 words, at random positions in the text."""
    words = text.split()
    for _ in range(2 + len(words) // 40):
        words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
    return " ".join(words)


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_rows(data_dir, table: str, rows: list[dict], like: Path) -> None:
    """Write rows to Parquet using the schema of the same table in the ``like`` directory."""
    schema = pq.read_schema(like / f"{table}.parquet").remove_metadata()
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(data_dir, f"{table}.parquet")
    )


def query_table(data_dir, table: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def get_component_labels(ids, edges) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    components = {id: {id} for id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {id: min(component) for id, component in components.items()}
