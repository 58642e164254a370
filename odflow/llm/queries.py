"""The text operators applied to the stored documents table, each as one query.

Every function takes the session and the folder of the stored tables and covers all rows and whole
texts. Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm import (
    contamination,
    exact_dedup,
    language,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    phrases,
    secrets,
    token_counts,
    token_files,
    top_k,
)
from odflow.llm.storage import read_documents
from odflow.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """A column per kind with its number of spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind in kinds]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the strong kinds, a digest of their places, and all spans."""
    found = secrets.find_secrets(read_documents(spark, folder))
    strong = F.filter("spans", lambda s: s["strong"])
    return found.select(
        "doc_id",
        *span_counts(strong, tuple(secrets.STRONG)),
        F.sha2(span_list(strong), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens: a row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return line_dedup.remove_repeated_lines(read_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, directly or in steps."""
    return near_dedup.near_duplicates(read_documents(spark, folder), shingle_words=4, percent=80)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens per document, by the pieces and scores of a public vocabulary."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_documents(spark, folder), vocabulary)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to binary token files and read back, with a checksum of their ids."""
    docs = read_documents(spark, folder)
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), run_folder(spark, "token-ids"))
    back = token_files.read_token_files(spark, files, docs.schema["doc_id"].dataType)
    return back.select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.find_contamination(read_documents(spark, folder), items)


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their ids, that language profiles don't learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read_documents(spark, folder)
    profiles = language.train_profiles(docs.where(~held_out()))
    return language.identify_language(docs, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of plain findings, a digest of their places, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, folder))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id",
        *span_counts(plain, personal_data.KINDS),
        F.sha2(span_list(plain), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth stored vector, the ten others with the largest inner product.

    Components are taken in steps of 1/1024, so that scores are whole numbers. Vectors with a null or
    non-finite component take no part.
    """
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = stored.where(finite).withColumn("embedding", whole)
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), 10)


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return phrases.collocations(read_documents(spark, folder))
