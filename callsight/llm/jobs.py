"""Corpus jobs with production settings: each takes (spark, root) and covers a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm import (
    bpe, language, main_text, mixing, near_copies, near_vectors, passages, sentence_pieces, sharding, token_files,
)
from callsight.llm.tables import corpus_table
from callsight.sinks import shared_table_path


def tokenizer_path(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and report where each one's ids lie in the stream
    of all ids, with a checksum, both read back from the files."""
    path = shared_table_path(spark, "tokens", root)
    token_files.write_token_files(corpus_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    sums = token_files.token_checksums(token_files.read_tokens(spark, path))
    return token_files.document_starts(spark, path).join(sums, ["file", "row"]).select(
        "doc_id", F.col("start").cast("long"), F.col("n_tokens").cast("long"), "ids_crc32")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; ids and decoded texts are reported as digests."""
    coded = bpe.encode_and_decode(corpus_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents by sentence pieces; ids and decoded texts are reported as digests."""
    coded = sentence_pieces.encode_pieces(corpus_table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return main_text.extract_pages(corpus_table(spark, root, "pages")).withColumn("n_chars", F.length("text"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash over 3-word shingles differs in at most 2 bits, as groups."""
    groups = near_copies.near_copy_groups(corpus_table(spark, root, "documents"), words=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, as groups."""
    return near_vectors.near_vector_groups(corpus_table(spark, root, "embeddings"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by id, is held out from training."""
    docs = corpus_table(spark, root, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
        "lang_pred", "score", "languages")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more from earlier ones, as a digest."""
    return passages.remove_repeats(corpus_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


SHARD_BYTES = 32 * 1024 * 1024


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as shards of at most 32 MB of text and list what each shard holds."""
    path = shared_table_path(spark, "shards", root)
    sharding.write_shards(corpus_table(spark, root, "documents"), SHARD_BYTES, path)
    return spark.read.parquet(path).select(
        "row.doc_id", "shard", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"))


# English at twice the weight of any other language; sources within a language alike.
MIX_WEIGHTS = {("src", "en"): 2.0}


def with_domain(docs: DataFrame) -> DataFrame:
    """Sources whose names differ only in a number at the end form one domain."""
    return docs.withColumn("domain", F.regexp_replace("source", r"\d+$", ""))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen for a mix of half the corpus, each language and source at its target weight."""
    docs = with_domain(corpus_table(spark, root, "documents"))
    mixed = mixing.mix_documents(docs, ["domain", "lang", "source"], MIX_WEIGHTS, budget_share=0.5, epochs=2)
    return mixed.select("doc_id", "domain", "lang", "source", mixing.text_bytes(F.col("text")).alias("n_bytes"), "epoch")
