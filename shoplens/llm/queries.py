"""One function per operator of this package, applied to a folder of tables with its usual
settings. Each takes a session and the folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bpe, exact_copies, filter_audit, languages, main_text, mixing, ngram_model, passages, quality, similar, token_transducer, toxicity, vector_codes,
)
from shoplens.llm.storage import read_columns, saved

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _held_out(folds: int) -> Column:
    """Rows kept out of training: one fold by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 1


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = read_columns(spark, folder, "pages", "page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.train_labeller(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return quality.judge_documents(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    return mixing.mix_documents(read_columns(spark, folder, "documents", "doc_id", "source", "text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and grade of each document's toxicity."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return toxicity.grade_toxicity(docs, toxicity.learn_toxicity(docs, read_columns(spark, folder, "labels", "doc_id", "toxic")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common runs of four words."""
    return similar.similar_groups(read_columns(spark, folder, "documents", "doc_id", "text"), width=4, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of those with a language."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    prototypes = languages.learn_languages(docs.where(~_held_out(3)))
    return languages.predict_languages(docs, prototypes).select("doc_id", _held_out(3).alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, and which of them stays."""
    return exact_copies.mark_copies(read_columns(spark, folder, "documents", "doc_id", "text"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a trigram model of four fifths of them."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    model = ngram_model.learn_model(docs.where(~_held_out(5)))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of their decoded text."""
    path = tokenizer_path()
    encoded = bpe.encode_documents(read_columns(spark, folder, "documents", "doc_id", "text"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), ","), "utf-8"), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode_documents(encoded, path, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already holds, and a digest of what is left."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for each vector, its error, and the error summed over equal labels."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding", "label")
    codec = vector_codes.learn_codec(vectors)
    codes = saved(vector_codes.encode_vectors(vectors, codec))
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codec.digest() if codec else None).alias("codebooks_sha256")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes per language, for every order of the filters."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    return filter_audit.audit_filters(docs, read_columns(spark, folder, "labels", "doc_id", "quality", "toxic"))


def ranked_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document by a vocabulary of ranks, and digests of its token ids and
    of their decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = token_transducer.encode_ranked(read_columns(spark, folder, "documents", "doc_id", "text"), path)
    counted = encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    decoded = token_transducer.decode_ranked(counted, path, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "utf-8"), 256).alias("decoded_sha256"))
