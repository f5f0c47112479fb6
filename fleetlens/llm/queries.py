"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, data_dir)`` and works on all rows of ``documents`` or ``pages``.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontaminate, exact_duplicates, fill_in_middle, fuzzy_fingerprints, fuzzy_lines, language_id, near_duplicates,
    packing, quality, token_counts, toxicity, url_filter, whitening,
)
from fleetlens.llm.url_filter import ALLOW, BLOCK, Rule
from fleetlens.sources.tables import table_path

SEQUENCE_TOKENS = 2048
URL_RULES = [
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Number of the fold a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(fold(4) != 2))
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds."""
    found = decontaminate.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences, with a checksum of the tokens."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                    SEQUENCE_TOKENS, with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of identical texts that each document belongs to, with the digest of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return exact_duplicates.exact_duplicate_groups(docs, carry=("text_sha256",))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word pieces in each document."""
    vocabulary = token_counts.sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that another occurrence stands for."""
    shorter = fuzzy_lines.without_repeated_lines(read(spark, data_dir, "documents"))
    return shorter.select("doc_id", "text", "lines_removed")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"), usable=fold(5) != 0)
    return toxicity.score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, and whether it is good enough to keep."""
    docs = read(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def similar_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal, and its group of similar fingerprints."""
    grouped = fuzzy_fingerprints.fingerprint_groups(read(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding in whitened components, one row for each component, with measures of the fit."""
    whitened, model = whitening.whiten_embeddings(read(spark, data_dir, "embeddings"))
    n, error = (model.n, model.identity_error) if model else (0, 0.0)
    explained = [float(e / model.variance) for e in model.eigenvalues] if model else []
    rows = whitened.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened"))
    share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("pos"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       F.col("col").alias("whitened"), share.alias("explained"), F.lit(error).alias("identity_error"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text rebuilt from that."""
    rearranged = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents"))
    return rearranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                             F.sha2("output", 256).alias("output_sha256"),
                             F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))
