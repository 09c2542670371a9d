"""Prepare the documents for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays, passages
that earlier documents hold are cut, secrets are replaced, and the rest is packed
into sequences. Each stage's result is written and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.near_duplicates import near_duplicates
from quoteflow.llm.packing import pack_documents
from quoteflow.llm.queries import BYTES, held_out, table
from quoteflow.llm.repeats import keep_first_passages
from quoteflow.llm.secret_scan import redact_secrets
from quoteflow.llm.staging import staged
from quoteflow.llm.toxicity import keep_clean, learn_lexicon


def with_lengths(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose score stays below the threshold."""
    return keep_clean(docs, learn_lexicon(docs, table(spark, sf_dir, "labels").where(~held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group that shares 80 % of its five-word shingles, the document with the smallest id; rows with one id go or stay together."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes and more that occurred before."""
    return with_lengths(keep_first_passages(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by its kind."""
    return with_lengths(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTES))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents of ``sf_dir`` to packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
