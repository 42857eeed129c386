"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables: ``documents``
(``doc_id, text, lang, source``), ``labels`` (``doc_id, toxic``), ``benchmark`` (``item_id,
text``) and ``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm import class_lm, language_id, toxicity, warc
from spendtrail.llm.decontamination import find_contamination
from spendtrail.llm.digest_index import DigestIndex, deduplicate
from spendtrail.llm.line_dedup import remove_repeated_lines
from spendtrail.llm.main_text import extract_main_text
from spendtrail.llm.merkle import dataset_proofs, fold_proof, proof_digest, row_digest
from spendtrail.llm.near_dedup import near_duplicate_components
from spendtrail.llm.packing import pack_documents
from spendtrail.llm.quality import apply_quality_rules
from spendtrail.llm.splits import id_remainder
from spendtrail.llm.token_alignment import align_tokens, weigh_links
from spendtrail.session import fresh_dir
from spendtrail.tables import load


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group and whether it represents the group."""
    return near_duplicate_components(load(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without runs of lines that repeat earlier text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out from training."""
    docs = load(spark, data_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify(texts, model).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(load(spark, data_dir, "documents"), vocabulary_file or default_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_piece_model() -> str:
    """The sentence-piece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a web archive without repeated payloads and describe what it holds."""
    pages = load(spark, data_dir, "pages")
    path = fresh_dir(spark, "archive")
    archive = warc.write_archive(pages, path)
    records = warc.resolve_revisits(warc.read_archive(spark, path, archive))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the documents is held out from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, load(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability under a class-based model; a seventh is held out from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    model = class_lm.train(docs.where(~held_out))
    return class_lm.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's repetition measures and whether the quality rules keep it."""
    return apply_quality_rules(load(spark, data_dir, "documents")).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts, decided while a new digest index is filled."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex.create(
        spark, fresh_dir(spark, "digest-index"), docs.schema["doc_id"].dataType.simpleString(), buckets
    )
    return deduplicate(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document against the dataset's root, with line feeds deleted from half of the texts.

    A document whose text lost a line feed no longer leads to the root.
    """
    docs = load(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    tampered = F.when(id_remainder(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select(
        F.col("source").alias("part"),
        F.col("doc_id").alias("key"),
        leaf(F.col("text")).alias("leaf"),
        leaf(tampered).alias("found"),
    )
    proofs = dataset_proofs(leaves).withColumn("folded_root", fold_proof(F.col("found"), F.col("proof")))
    return proofs.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None, piece_model_file: str | None = None
) -> DataFrame:
    """How each document's tokens under two tokenizers match, and how usual its matches are in the corpus."""
    aligned = align_tokens(
        load(spark, data_dir, "documents"), vocabulary_file or default_vocabulary(), piece_model_file or default_piece_model()
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
