"""Raw text lines: reading landing files, dropping headers, numbering across files.

A raw line table has ``source_file``, ``line_no`` (1-based within the file) and
``line`` (the text without its terminator).

Numbering is global, in (source_file, line_no) order, yet never runs a window
over the whole table in one task: lines are grouped into blocks of consecutive
line numbers within a file, the small table of block counts gets an exclusive
prefix sum, and each line's number is its block's offset plus its rank inside
the block. A block holds at most ``block_lines`` lines however large a file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.functions.parsing import HEADER_PREFIX, is_header

BLOCK_LINES = 1 << 20


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Read every text file under ``root`` as one row per line.

    ``source_file`` is the file's path relative to ``root``. Line numbers come
    from the file split each line was read from: lines are ranked within their
    split in read order, and each split is offset by the lines of the earlier
    splits of the same file, so a file split across many tasks is still numbered
    in file order. Blank lines are rows. Lines end at a line feed only, so a carriage
    return stays part of its line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_within_files(raw_text(reader, root), root)


def raw_text(reader, root: str) -> DataFrame:
    """Lines of text files with their file and split, from a batch or a stream reader."""
    return reader.option("lineSep", "\n").text(root).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )


def _relative_path(spark: SparkSession, root: str) -> Column:
    """The path below ``root``, decoded; an error if a file lies elsewhere."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = system.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    encoded = F.regexp_replace(F.regexp_replace("_path", r"^[a-z][a-z0-9+.-]*:(//[^/]*)?", ""), r"\+", "%2B")
    full = F.url_decode(encoded)
    outside = F.raise_error(F.concat(F.lit(f"not below {top}: "), full))
    return F.when(full.startswith(top), F.substring(full, len(top) + 1, 1 << 30)).otherwise(outside)


def number_within_files(raw: DataFrame, root: str) -> DataFrame:
    """``source_file, line_no, line`` from the rows of :func:`raw_text` in read order."""
    raw = raw.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "source_file", _relative_path(raw.sparkSession, root)
    )
    splits = raw.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "source_file", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("source_file", "_split").orderBy("_pos")
    return raw.join(offsets, ["source_file", "_split"]).select(
        "source_file",
        (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("line_no"),
        "line",
    )


def drop_header_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every line whose raw text starts with ``prefix``, wherever it occurs."""
    return lines.where(~is_header(F.col("line"), prefix))


def number_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``seq`` = 1, 2, ... in (source_file, line_no) order across all files, with no gaps."""
    block = F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint")
    blocked = lines.withColumn("_block", block)
    counts = blocked.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per block: a small table, so a single ordered window over it is cheap.
    earlier = Window.orderBy("source_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "source_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("source_file", "_block").orderBy("line_no")
    numbered = blocked.join(offsets, ["source_file", "_block"]).withColumn(
        "seq", (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_block", "_offset")


def numbered_purchase_lines(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Headers dropped, then numbered: the common start of every purchase-line job."""
    return number_lines(drop_header_lines(lines, prefix)).select("seq", "source_file", "line_no", "line")


READ_PURCHASE_LINES_SQL = """
SELECT source_file, line_no, line FROM purchase_lines
"""

DROP_HEADER_LINES_SQL = """
SELECT source_file, line_no, line FROM purchase_lines WHERE NOT starts_with(line, 'user')
"""

NUMBER_LINES_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS seq, source_file, line_no, line
FROM purchase_lines WHERE NOT starts_with(line, 'user')
"""
