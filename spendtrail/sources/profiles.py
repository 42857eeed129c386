"""Raw profile lines to the eight-column text profile, and the lines that do not fit.

Each file's first line is skipped whatever it holds (later lines that look like a
header are data). Lines are split on every comma with no quoting, so a quoted
value holding a comma splits. A line is a profile when it has exactly eight
fields; every field is kept as text exactly as written, an empty field as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parsing import field, fields

PROFILE_COLUMNS = ("pid", "label", "gender", "age", "province", "city", "make", "model")


def _body(lines: DataFrame) -> DataFrame:
    parts = fields("line")
    return lines.where(F.col("line_no") != 1).select("*", parts.alias("_parts"), F.size(parts).alias("fields"))


def read_profiles(lines: DataFrame) -> DataFrame:
    """One row per eight-field line: source_file, line_no and the eight text columns."""
    body = _body(lines).where(F.col("fields") == 8)
    return body.select(
        "source_file",
        "line_no",
        *[field(F.col("_parts"), i + 1).alias(name) for i, name in enumerate(PROFILE_COLUMNS)],
    )


def quarantine_profile_lines(lines: DataFrame) -> DataFrame:
    """Lines (other than each file's first) whose field count is not eight."""
    body = _body(lines).where(F.col("fields") != 8)
    return body.select("source_file", "line_no", "line", F.col("fields").cast("int"))


_SPLIT_PROFILE_LINES = """
WITH body AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS p FROM profile_lines WHERE line_no <> 1)
"""

READ_PROFILES_SQL = _SPLIT_PROFILE_LINES + """
SELECT source_file, line_no, p[1] AS pid, p[2] AS label, p[3] AS gender, p[4] AS age, p[5] AS province,
       p[6] AS city, p[7] AS make, p[8] AS model
FROM body WHERE len(p) = 8
"""

QUARANTINE_PROFILE_LINES_SQL = _SPLIT_PROFILE_LINES + """
SELECT source_file, line_no, line, CAST(len(p) AS INTEGER) AS fields FROM body WHERE len(p) <> 8
"""

CITY_DISTRIBUTION_SQL = _SPLIT_PROFILE_LINES + """,
counts AS (SELECT p[6] AS city, COUNT(*) AS profiles FROM body WHERE len(p) = 8 GROUP BY 1)
SELECT city, profiles, CAST(ROW_NUMBER() OVER (ORDER BY profiles DESC, city) AS INTEGER) AS position FROM counts
"""
