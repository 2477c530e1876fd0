"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage works on all that the one before kept, is written as Parquet and read
again, so a lost executor costs only the current stage. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.bpe import encode_texts, load_automaton
from mercato.llm.mixing import DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, mix_sources, with_domain
from mercato.llm.quality import keep_good, train_quality
from mercato.llm.secrets import redact_secrets
from mercato.llm.simhash import drop_near_duplicates
from mercato.session import fresh_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses documents so that domains, languages and sources meet their weights, each document at most once."""
    weights = {"domain": DOMAIN_WEIGHTS, "lang": LANGUAGE_WEIGHTS}
    # The whole row travels beside the columns that the mix reads, so columns named like those it adds survive.
    rows = docs.select("doc_id", "text", "lang", "source", F.struct(*docs.columns).alias("document"))
    return mix_sources(with_domain(rows), weights=weights, budget_share=0.7, most_epochs=1).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids``): each text's token ids, packed as little-endian unsigned 32-bit numbers."""
    automaton = load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, automaton, decode=False).select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to documents; their outputs stay in new folders under the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
