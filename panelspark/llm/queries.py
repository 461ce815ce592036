"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

Every job is a function of (spark, data_dir) and returns a row per document,
page, conversation or neighbour. Lists and long results are given as digests,
so that two runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import (conversations, decontaminate, divergence, language, middles, near_copies, neighbours, pages, pieces,
               pseudonyms, quality, repeats, secrets)

HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)"
# Set spark.panelspark.pseudonymKey to a secret of your own; pseudonyms are only as safe as it is.
KEY_SETTING, SAMPLE_KEY = "spark.panelspark.pseudonymKey", "a key for trying things out"


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a passage of a benchmark item, and in which items."""
    found = decontaminate.benchmark_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("matched_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matched_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "matches")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, SAMPLE_KEY)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and how many were."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; a third of the rows is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(f"not {HELD_OUT}"))
    return language.identify_language(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has secrets, by kind."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    table = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return pages.extract_text(table, pages.fit_pages(table)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def default_pieces() -> pieces.Pieces:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_texts(docs, default_pieces()).select("doc_id", "n_tokens", "exact", "ids")


def chat_texts(turns: DataFrame) -> DataFrame:
    """Each conversation as training text, with digests of what is read back from it."""
    done = conversations.format_conversations(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.withColumn("__loss", conversations.under_loss(F.col("formatted"), F.col("loss"))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("__loss").cast("long").alias("loss_chars"), F.sha2(F.col("__loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; a third of the rows is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(f"not {HELD_OUT}")
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes that an earlier one has too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), "removed")


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-middle text, with digests of it and of the text that is read back from it."""
    done = middles.move_middles(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    back = middles.restore(F.col("output"), F.col("form"))
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"), F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from those of the others of its language, and which words stand out."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))
