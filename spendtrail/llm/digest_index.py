"""Exact deduplication against a persistent index of text digests.

The index is a table of ``(digest, doc_id)``, one row per distinct text ever added,
bucketed and sorted by digest in a folder of its own. New documents are reduced to one row
per digest, a sort-merge anti-join keeps the digests that the index lacks, and those are
appended. The index side of that join is never shuffled, so adding a day's documents to years
of them moves the day's digests only.

A text may have any number of copies. Each copy carries one of 64 salts; a group notes in a
64-bit set which salts its copies use, and its decision is sent once to each of them. So the
copies of one text are spread over up to 64 tasks, and no threshold decides which texts are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.staging import staged

SALTS = 64


@dataclass(frozen=True)
class DigestIndex:
    """An index folder, registered as a table of the session."""

    spark: SparkSession
    table: str

    @staticmethod
    def create(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 256) -> DigestIndex:
        """Start an empty index at ``path``, for ids of ``id_type``.

        ``buckets`` is fixed for the index's life: choose it so that a bucket of the final
        index, at about 45 bytes a text, fits a task's memory.
        """
        spec = spark.createDataFrame([(id_type, buckets)], "id_type string, buckets int")
        spec.coalesce(1).write.mode("errorifexists").json(f"{path}/spec")
        return DigestIndex.open(spark, path)

    @staticmethod
    def open(spark: SparkSession, path: str) -> DigestIndex:
        """The index that :meth:`create` started at ``path``, in this or an earlier session."""
        id_type, buckets = spark.read.schema("id_type string, buckets int").json(f"{path}/spec").first()
        table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, doc_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION :path",
            args={"path": f"{path}/digests"},
        )
        return DigestIndex(spark, table)

    def digests(self) -> DataFrame:
        """Every indexed digest with the document that stands for its text."""
        return self.spark.table(self.table)

    def append(self, digests: DataFrame) -> None:
        """Add ``(digest, doc_id)`` rows whose digests the index lacks."""
        digests.select("digest", "doc_id").write.insertInto(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each row of ``docs`` (``doc_id``, ``text``) whether it stays, and index its text.

    Texts are equal when they are identical; a null text equals an empty one. Of equal new texts
    the row with the largest id stays. A text that the index already holds stays nowhere, unless
    it is the very document that the index names: adding the same documents again, after a
    failure for instance, gives the same decisions.

    Returns ``doc_id``, ``digest`` (SHA-256 of the text in UTF-8), ``keep_id`` (the document that
    stands for the text), ``group_size`` (rows of ``docs`` with this text) and ``kept``. Of
    repeated rows with one id only one stays. A row without an id stays only if no equal row has
    one. An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")),
        "digests",
    )
    groups = staged(
        rows.groupBy("digest").agg(
            F.max("doc_id").alias("doc_id"),
            F.coalesce(F.max_by("row", "doc_id"), F.min("row")).alias("row"),
            F.count(F.lit(1)).alias("group_size"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        ),
        "digest-groups",
    )
    index.append(groups.join(index.digests().hint("merge"), "digest", "left_anti"))

    known = index.digests().withColumnRenamed("doc_id", "keep_id").hint("merge")
    stays = F.when(F.col("doc_id").eqNullSafe(F.col("keep_id")), F.col("row"))
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.getbit("salts", s) == 1)
    decisions = groups.join(known, "digest").select(
        "digest", F.explode(used).alias("salt"), "keep_id", "group_size", stays.alias("stays")
    )
    return rows.join(decisions, ["digest", "salt"]).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("stays")).alias("kept")
    )
