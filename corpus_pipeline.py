"""From raw documents to token ids: five stages, each over all that the one before kept.

A stage is a function of (spark, docs, data_dir). Each result is written as
Parquet to the cluster's shared folder and read again for the next stage, so a
stage that fails can start from its input. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelspark.llm import decontaminate, language, near_copies, pieces, pseudonyms
from panelspark.llm.queries import default_pieces, pseudonym_key
from panelspark.llm.texts import set_aside
from panelspark.session import settle
from panelspark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what has a language and isn't torn between two; ``lang`` becomes the predicted one."""
    model = language.fit_languages(docs)
    return set_aside(docs, {"lang_pred", "score", "ambiguous"}, lambda own: language.identify_language(own, model)
                     .where(f"lang_pred != '{language.UNKNOWN}' and not ambiguous")
                     .withColumn("lang", F.col("lang_pred")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_names(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new text."""
    return set_aside(docs, {"n_replaced", "__found"}, lambda own: pseudonyms.pseudonymise(own, pseudonym_key(spark))
                     .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return pieces.encode_texts(docs, default_pieces()).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near copies", without_copies),
    ("benchmarks", without_benchmarks),
    ("personal data", without_names),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
