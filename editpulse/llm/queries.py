"""Queries that run each operator on a full table in the data directory with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.batches import use_small_batches
from editpulse.llm.bpe import BpeTokenizer
from editpulse.llm.html_text import main_text
from editpulse.llm.jaccard import JaccardJoin
from editpulse.llm.mixing import mix_sources
from editpulse.llm.pivots import near_duplicates
from editpulse.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from editpulse.llm.sharding import SHARD_BYTES, assign_shards, write_shards
from editpulse.llm.topk import quantize, top_k
from editpulse.llm.toxicity import ToxicityModel, fit_toxicity, join_labels
from editpulse.llm.urls import ALLOW, BLOCK, apply_url_rules
from editpulse.sources.tables import table_path
from editpulse.storage.scratch import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, setting the session to use small batches for large rows."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table))


def load_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return BpeTokenizer(path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def held_out() -> Column:
    """Flag a deterministic 20% holdout, whose labels only serve to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on all labelled documents outside the holdout set."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(join_labels(read(spark, data_dir, "documents"), labels))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return JaccardJoin(read(spark, data_dir, "documents")).groups()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, cluster and keep flag at cosine similarity >= 0.95."""
    return near_duplicates(read(spark, data_dir, "embeddings"))


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    assigned = assign_shards(read(spark, data_dir, "documents"), limit=limit)
    written = write_shards(assigned, resolve_output_folder(spark, output))
    return written.select("doc_id", "shard", "prefix", "n_bytes")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus, upweighting small sources."""
    sampled = mix_sources(
        read(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return sampled.drop("text")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets by kind and offset, with a digest of known-pattern spans.

    An assignment's span runs from its name to the end of its value.
    """

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("found", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    docs = read(spark, data_dir, "documents")
    known_spans = F.filter("found", lambda span: span.kind != RANDOM_KIND)
    return docs.select(
        "doc_id", find_secrets("text", with_names=True).alias("found")
    ).select(
        "doc_id",
        *map(count_spans, KNOWN_SECRET_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = load_tokenizer(tokenizer).round_trip("text").alias("coded")
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(concat_ws(' ', CAST(coded.ids AS array<string>)), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


QUERIES = (
    top_k_search,
    jaccard_join,
    toxicity_scores,
    embedding_dedup,
    document_shards,
    html_extraction,
    source_mixture,
    secret_scan,
    bpe_round_trip,
    url_filter,
)
