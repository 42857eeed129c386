"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with the columns of the ``documents`` table; the last returns packed
pieces. ``run`` writes every stage's result to the shared folder and reads it for the next,
so a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm import language_id
from spendtrail.llm.decontamination import find_contamination
from spendtrail.llm.line_dedup import remove_repeated_lines
from spendtrail.llm.near_dedup import near_duplicate_components
from spendtrail.llm.packing import pack_documents
from spendtrail.llm.queries import default_vocabulary
from spendtrail.llm.staging import staged, staged_for_texts
from spendtrail.tables import load

# Share of a text's letters that known languages surround alike, below which it is in none of them.
# Texts that mix known languages stay above it, however many languages there are.
MIN_FAMILIARITY = 0.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels know."""
    judged = language_id.identify(docs, language_id.train(docs))
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("familiarity") >= MIN_FAMILIARITY)
    return judged.where(known).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete repeated runs of lines, and the documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    kind = docs.schema["n_chars"].dataType
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", length.cast(kind)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicate_components(docs).where("not kept").select("doc_id")
    return docs.join(staged_for_texts(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    judged = find_contamination(docs.select("doc_id", "text"), load(spark, data_dir, "benchmark"))
    found = staged_for_texts(judged.where("contaminated").select("doc_id"), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table of ``data_dir`` through all stages."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
