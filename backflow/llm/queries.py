"""Named queries that run the operators with production settings on a folder of tables.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Queries that can be expressed in SQL have an independent DuckDB implementation in ``sql/``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backflow.llm.documents import text_or_empty
from backflow.llm.exact_dedup import mark_exact_duplicates
from backflow.llm.mixing import MixResult, assign_cyclic_weights, plan_source_mix
from backflow.llm.packing import pack_documents
from backflow.llm.quality import QualityClassifier, train_quality_classifier
from backflow.llm.repeated_spans import remove_repeated_spans
from backflow.llm.search import quantize, search_top_k
from backflow.llm.secret_scan import PATTERN_KINDS, SecretScanner, find_secrets
from backflow.llm.simhash import mark_near_duplicates
from backflow.llm.token_counts import count_tokens
from backflow.llm.tokenization import resolve_tokenizer_path
from backflow.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from backflow.session import create_literal_df

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
FOLDS, QUALITY_THRESHOLD = 5, 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
END_TOKEN, SEQUENCE_LENGTH = 2, 4096
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def get_duckdb_sql(query_name: str) -> str:
    """Return a query's DuckDB SQL, which expects views named after the tables."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def build_default_mix(documents: DataFrame) -> MixResult:
    """Mix sources with cyclic weights 5, 2, 1, targeting 150% of the corpus in up to two epochs."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return plan_source_mix(
        documents, weights, total_share=MIX_SHARE, max_epochs=MAX_EPOCHS
    )


def train_default_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train a classifier on the folder's labels, holding out one fold for evaluation.

    The size bucket is the only metadata feature. Language and source must not affect the score.
    """
    size_bucket = F.floor(
        F.log2(F.coalesce("n_chars", F.length(text_or_empty())) + 1.0)
    )
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_quality_classifier(
        read_table(spark, folder, "documents"), labels, [size_bucket]
    )


def build_default_sequences(documents: DataFrame) -> DataFrame:
    """Build sequences of up to 4096 tokens, each a single chunk at ``offset`` 0 with a checksum."""
    sequences = pack_documents(
        documents,
        resolve_tokenizer_path(VOCABULARY),
        end_token=END_TOKEN,
        max_length=SEQUENCE_LENGTH,
    )
    offset = F.lit(0).cast("long")
    return sequences.withColumns({"ids_crc32": F.crc32("token_ids"), "offset": offset})


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the default mix and its source's target."""
    return build_default_mix(read_table(spark, folder, "documents")).allocation()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document is kept."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding", VECTOR_SCALE
    )
    queries = vectors.where(F.col("id") % QUERY_EVERY == 0)
    return search_top_k(queries, vectors, NEIGHBOURS).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block decision and matching rule. Unmatched pages are allowed."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without previously seen passages, plus the removed ranges."""
    cleaned = remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        "text",
        removed_chars.cast("long").alias("removed_chars"),
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
        "shared_spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = train_default_classifier(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    fields = "kind", "start", "end"
    scanner = SecretScanner(whole_assignments=True)
    return find_secrets(read_table(spark, folder, "documents"), scanner).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERN_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), *fields).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash in hex, and the smallest id among its near copies."""
    documents = read_table(spark, folder, "documents")
    marked = mark_near_duplicates(
        documents, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return marked.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2048 tokens."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training sequence's source document, token range and token id checksum."""
    return build_default_sequences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
