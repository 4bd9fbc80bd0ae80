"""The corpus jobs: each reads its tables below a data folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.llm import bpe, fingerprints, jaccard, mixing, neighbours, quality, repeats, secrets, token_counts, toxicity, url_rules

#: What the crawl may keep: (verdict, host and path).
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_rules.judged_urls(table(spark, data_dir, "pages"), url_rules.url_rules(spark, URL_RULES))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it overflows a context of 1,024 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(table(spark, data_dir, "documents"), file, limit=1024)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, and prove the round trip."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encoded(table(spark, data_dir, "documents"), file)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced copy of it, to see what they tell apart."""
    return fingerprints.edit_fingerprints(table(spark, data_dir, "documents"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from fitting: its id's CRC-32 leaves ``part`` modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxic passages; a third of the labels stays unseen for testing."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out(3, 1))))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality; a fifth of the labels stays unseen for testing."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = quality.quality_of(docs, labels.where(~held_out(5, 0)))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order of the documents in which no source dominates."""
    drawn = mixing.mixed(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return drawn.select("doc_id", "source", "pass", "place")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85% of their four-word shingles."""
    return jaccard.similar_groups(table(spark, data_dir, "documents"), width=4, percent=85)


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier text has, and digest what is left."""
    cut = repeats.without_repeats(table(spark, data_dir, "documents"), length=100)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each form, and where all of them are."""
    found = secrets.with_secrets(table(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*secrets.FORMS)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
