"""Small test corpora and reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from backflow.llm.queries import VOCABULARY, get_duckdb_sql
from backflow.llm.tokenization import resolve_tokenizer_path
from backflow.session import create_literal_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row hash content document draw origin size copy place first count fingerprint result cuts
    passes start length slot host path rule n_tokens kept _part _join_hash
""".split()

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ña çé".split()
)


def words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, num_sentences: int) -> str:
    """Generate ``num_sentences`` sentences of 9 to 14 words each."""
    sentences = (" ".join(words(rng, rng.randint(9, 14))) for _ in range(num_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text, source) rows with null, blank and very long texts, plus duplicates."""
    rng = Random(1)
    shared_text = generate_text(rng, 30)
    long_text = generate_text(rng, 3000)
    return [
        *((100 + n, generate_text(rng, 1 + n % 12), f"s{n % 5}") for n in range(60)),
        *((200 + n, shared_text, "s0") for n in range(12)),
        (220, shared_text.replace(". ", ".\t\r\n "), "s1"),
        (221, shared_text + " Fin.", "s1"),
        (222, shared_text.upper(), "s2"),
        (223, " " + shared_text, None),
        (1, None, "s0"),
        (2, "", None),
        (3, " \t\n\v\f\r", "blank"),
        (4, "one", ""),
        (5, "two joined \x1c\x00 ÉΣ İ é 😀 語 <|endoftext|> it's 2024", "😀"),
        (6, long_text, "Ｍ"),
        (7, long_text, "s3"),
        *[(8, "the very same row twice", "s4")] * 2,
        (9, "one id", "s4"),
        (9, "for two texts", "s4"),
        (None, "no id at all", "s4"),
        (None, shared_text, "s4"),
        (-(2**63), "the smallest id", "s2"),
        (2**63 - 1, "the largest id", "s2"),
    ]


def to_document_rows(rows: list[tuple]) -> list[tuple]:
    """Convert (doc_id, text) or (doc_id, text, source) tuples to rows of the documents table."""
    return [
        (doc_id, text, None, *(source or ["s"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]


def corpus(spark, rows: list[tuple]):
    """Create a documents DataFrame with multiple partitions."""
    return create_literal_df(spark, to_document_rows(rows), SCHEMAS["documents"])


def with_conflicting_columns(df):
    """Add columns that collide with internal names, a column with a dotted name, and a map."""
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return df.withColumns(extra_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))})


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(
            table, output_dir / f"{name}.parquet", row_group_size=len(rows) // 48 + 1
        )
    return str(output_dir)


def run_duckdb_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference query in DuckDB and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if Path(f"{data_dir}/{table}.parquet").exists():
                conn.sql(
                    f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
                )
        result = conn.sql(get_duckdb_sql(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(text: str | None, vocabulary: str = VOCABULARY) -> list[int]:
    """Tokenize the text without chunking and return its token IDs."""
    return _load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint of four-word shingles, one bit at a time."""
    tokens = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    """Find all pairs of 64-bit fingerprints within the given Hamming distance by brute force."""
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
