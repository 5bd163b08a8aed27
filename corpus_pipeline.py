"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage
except the last preserves the ``documents`` schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm import queries
from editpulse.llm.columns import unpack_row, pack_row
from editpulse.llm.jaccard import drop_near_duplicates
from editpulse.llm.mixing import mix_sources
from editpulse.llm.secret_scan import find_secrets, redact
from editpulse.session import build_session
from editpulse.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Null text scores as empty."""
    scored = queries.train_toxicity_model(spark, sf_dir).score(
        docs.select(pack_row(), "text")
    )
    return unpack_row(scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by id and keep the lowest id in each group of exact or near duplicates.

    Rows with a null id or no words are retained.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. Rows with no secrets or null text are unchanged."""
    scanned = docs.select(pack_row(), find_secrets("text").alias("spans"))
    redacted = scanned.withColumn("text", redact(F.col("row.text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unpack_row(redacted.withColumn("row", row))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, one row per sample. Skips blank text."""
    return unpack_row(mix_sources(docs.select(pack_row(), "doc_id", "text", "source")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as ``token_ids`` and hash the decoded text. Null text yields no tokens.

    A training job can use the digest to verify that it has loaded the same vocabulary.
    """
    metadata_cols = ["doc_id", "lang", "source"]
    encoded = docs.select(
        *metadata_cols, queries.load_tokenizer().round_trip("text").alias("coded")
    )
    return encoded.selectExpr(
        *metadata_cols,
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument("output", help="a new folder for the tokenised rows")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
