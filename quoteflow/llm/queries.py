"""Corpus jobs over the landed tables: each reads whole tables and texts, and returns one row per result.

``data_dir`` holds the tables as Parquet; ``tokenizers`` is the folder of the
public tokenizer files, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fill_middle import fill_in_middle, restored
from .html_text import extract_pages
from .merkle import proof_hash, recomputed_root, row_hash, with_proofs
from .near_duplicates import near_duplicates
from .packing import pack_documents
from .pieces import decode_pieces, encode_pieces
from .repeated_windows import remove_repeated_windows
from .repeats import remove_repeats
from .secret_scan import find_secrets
from .simhash import fingerprint_texts, likeness, near_fingerprints
from .staging import staged
from .token_counts import section_tokens
from .toxicity import THRESHOLD, learn_lexicon, score_texts
from .vector_search import top_products, whole_vectors

PIECES, BYTES = "piece_bpe_32k.model", "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sha256(text) -> object:
    """Lowercase hexadecimal SHA-256 of a string's UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def piece_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, digests of its SentencePiece ids and of the text decoded from them, to compare tokenizer runs."""
    model = tokenizer(PIECES, tokenizers)
    coded = decode_pieces(encode_pieces(table(spark, data_dir, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256"))


def held_out():
    """Whether a document is kept back from learning: a third of them, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its toxicity, by a lexicon learnt from the labels of the documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, table(spark, data_dir, "labels").where(~held_out()))
    return score_texts(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def line_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole document."""
    return section_tokens(table(spark, data_dir, "documents"), tokenizer(BYTES, tokenizers))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one that stays of each."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85)


def compare_fingerprints(rows: DataFrame) -> DataFrame:
    """Per text, how like its fingerprint is to those of an edited copy and of another text.

    ``rows`` holds ``doc_id``, ``text``, ``edited`` and ``other``; null texts count as
    empty ones. ``n_near`` counts the other rows whose text's fingerprint lies within
    the search radius, for every row whose id is divisible by 50.
    """
    sized = rows.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
    sized = sized.withColumn("edited_sha256", sha256(F.coalesce("edited", F.lit(""))))
    sized = sized.select("doc_id", "n_chars", "edited_sha256", "text", "edited", "other")
    prints = staged(fingerprint_texts(sized, {"text": "fingerprint", "edited": "edited_fingerprint", "other": "other_fingerprint"}))
    asked = F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))
    near = near_fingerprints(prints.where(asked), prints).groupBy(F.col("query").alias("fingerprint")).agg((F.sum("size") - 1).alias("n_near"))
    found = prints.where(asked).join(near, "fingerprint", "left").unionByName(prints.where(~asked), allowMissingColumns=True)
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "other_fingerprint").alias("near_other"), "n_near",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and markup."""
    return extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product, for every vector whose id is divisible by 50."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where secrets lie, and how many of the common kinds there are."""

    def of_kind(*kinds: str):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    common = of_kind("assign", "access", "hex")
    return find_secrets(table(spark, data_dir, "documents")).select("doc_id", *counts, sha256(listed(common)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer(BYTES, tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it lies in passages of 200 bytes that also occur elsewhere, and a digest of the rest."""
    cut = remove_repeats(table(spark, data_dir, "documents"), 200, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how it was cut to train filling in the middle, with digests of the new text and of the text restored from it."""
    cut = fill_in_middle(table(spark, data_dir, "documents")).select("*", restored().alias("restored"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"), sha256(F.col("restored")).alias("restored_sha256"))


def verified_rows(rows: DataFrame) -> DataFrame:
    """Whether each document, as a reader received it, is the one that the manifest of the dataset vouches for.

    ``rows`` holds the columns of ``documents``, and the text that was ``received``.
    """
    before = ("doc_id", "source", "lang", "n_chars")
    leaves = rows.select("doc_id", "lang", row_hash(*before, "text").alias("hash"), row_hash(*before, "received").alias("found"))
    proven = with_proofs(leaves, "lang", "doc_id").withColumn("folded_root", recomputed_root("found"))
    return proven.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", proof_hash().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in runs of 20 that occurred before, and a digest of the words that stay."""
    cut = remove_repeated_windows(table(spark, data_dir, "documents"), 20)
    return cut.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))
