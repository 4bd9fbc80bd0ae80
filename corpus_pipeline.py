"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept.  Its result is written to the
shared folder and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.llm import bpe, jaccard, mixing, repeats, toxicity
from tabinsight.llm.jobs import table
from tabinsight.llm.texts import packed, unpacked_columns
from tabinsight.session import written_once

#: Toxicity scores from here on reject a document.
TOXIC = 0.5
#: Evenness that the mix of sources is raised to, as a share of the highest entropy.
EVENNESS = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with toxic passages; the model learns from all labels."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return jaccard.one_of_each_group(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    read = ("doc_id", "text")
    cut = repeats.without_repeats(packed(docs, read), carried=["rest"]).where("n_bytes = 0 or length(kept) > 0")
    # A cut can leave parts of a character at its ends: they are dropped.
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.size("removed") == 0, whole).otherwise(F.replace(whole, F.lit("\ufffd"), F.lit("")))
    kept = cut.select("doc_id", text.alias("text"), "rest").select(unpacked_columns(docs, read))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the mix is even enough; none is lost.  They are
    written in the order of training."""
    read = ("doc_id", "source", "text")
    mixed = mixing.mixed(packed(docs, read), entropy_share=EVENNESS, whole=True)
    return mixed.orderBy("pass", "place").select(unpacked_columns(docs, read))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every drawn document, with digests that prove the round trip."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written_once(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
