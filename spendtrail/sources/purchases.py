"""Typed views of numbered purchase lines, and the quarantine of lines that do not parse.

Input: numbered lines (``seq``, ``source_file``, ``line_no``, ``line``) with
headers already dropped. Fields are user, order date (yyyyMMdd), item count and
amount; fields after the fourth are ignored. Each projection keeps only the lines
valid for the fields it needs, so a line missing its amount can still report
its item count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parsing import (
    AMOUNT_FIELD,
    DATE_FIELD,
    PRODUCTS_FIELD,
    USER_FIELD,
    cents_or_null,
    date_or_null,
    decimal_or_null,
    field,
    fields,
    integer_or_null,
)


def with_fields(numbered: DataFrame) -> DataFrame:
    """Add the split fields and their typed readings (null where a field does not parse)."""
    parts = fields("line")
    return numbered.select(
        "*",
        F.size(parts).alias("_nfields"),
        field(parts, USER_FIELD).alias("_user_text"),
        field(parts, DATE_FIELD).alias("_date_text"),
        field(parts, PRODUCTS_FIELD).alias("_products_text"),
        field(parts, AMOUNT_FIELD).alias("_amount_text"),
    ).select(
        "*",
        integer_or_null(F.col("_user_text")).alias("_user_id"),
        date_or_null(F.col("_date_text")).alias("_date"),
        integer_or_null(F.col("_products_text"), "int").alias("_products"),
        decimal_or_null(F.col("_amount_text")).alias("_amount"),
        cents_or_null(F.col("_amount_text")).alias("_amount_cents"),
    )


def user_amounts(numbered: DataFrame) -> DataFrame:
    """(seq, user as written, amount) for lines with four or more fields and a decimal amount."""
    f = with_fields(numbered)
    ok = (F.col("_nfields") >= 4) & F.col("_amount").isNotNull()
    return f.where(ok).select("seq", F.col("_user_text").alias("user"), F.col("_amount").alias("amount"))


def user_products(numbered: DataFrame) -> DataFrame:
    """(seq, user as written, products) for lines with three or more fields and an integer count."""
    f = with_fields(numbered)
    ok = (F.col("_nfields") >= 3) & F.col("_products").isNotNull()
    return f.where(ok).select("seq", F.col("_user_text").alias("user"), F.col("_products").alias("products"))


def user_orders(numbered: DataFrame) -> DataFrame:
    """(seq, numeric user, order id = seq, amount): ``007`` and ``7`` are one user here."""
    f = with_fields(numbered)
    ok = (F.col("_nfields") >= 4) & F.col("_user_id").isNotNull() & F.col("_amount").isNotNull()
    return f.where(ok).select(
        "seq",
        F.col("_user_id").alias("user_id"),
        F.col("seq").alias("order_id"),
        F.col("_amount").alias("amount"),
    )


def failure_reason(strict_amount: bool = False) -> Column:
    """The first rule a line breaks, or null for a fully valid line.

    ``strict_amount`` also rejects amounts with more than two fraction digits.
    """
    amount = F.col("_amount_cents") if strict_amount else F.col("_amount")
    return (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(F.col("_nfields") < 4, F.lit("too_few_fields"))
        .when(F.col("_user_id").isNull(), F.lit("bad_user"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(F.col("_products").isNull(), F.lit("bad_products"))
        .when(amount.isNull(), F.lit("bad_amount"))
    )


def order_failure_reason() -> Column:
    """Why a line cannot yield an order (numeric user and amount), or null when it can."""
    return (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(F.col("_nfields") < 4, F.lit("too_few_fields"))
        .when(F.col("_user_id").isNull(), F.lit("bad_user"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
    )


def quarantine_purchase_lines(numbered: DataFrame, strict_amount: bool = False) -> DataFrame:
    """Lines that do not parse into user, date, item count and amount, with the reason."""
    f = with_fields(numbered).withColumn("reason", failure_reason(strict_amount))
    return f.where(F.col("reason").isNotNull()).select("seq", "source_file", "line_no", "line", "reason")


def user_key_variants(lines: DataFrame) -> DataFrame:
    """Numeric users written in two or more raw forms (``7``, ``007``, `` 7``).

    A text-keyed job sees such a user as several users, a number-keyed job as one.
    Lines are grouped by (user, raw form) first, so the result needs only the
    small table of distinct forms.
    """
    f = lines.select(field(fields("line"), USER_FIELD).alias("raw"))
    f = f.select("raw", integer_or_null(F.col("raw")).alias("user_id")).where(F.col("user_id").isNotNull())
    forms = f.groupBy("user_id", "raw").agg(F.count(F.lit(1)).alias("_n"))
    out = forms.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("forms"), F.sum("_n").cast("bigint").alias("lines")
    )
    return out.where(F.col("forms") >= 2)


# Numbered, split non-header lines, shared by the expected-result SQL below.
_PARSED_LINES = """
WITH numbered AS (
  SELECT ROW_NUMBER() OVER (ORDER BY source_file, line_no) AS seq, source_file, line_no, line,
         string_split(line, ',') AS p
  FROM purchase_lines WHERE NOT starts_with(line, 'user')),
parsed AS (
  SELECT *, len(p) AS nf,
         CASE WHEN regexp_matches(trim(p[1]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[1]) AS BIGINT) END AS uid,
         CASE WHEN regexp_matches(p[2], '^[0-9]{8}$') THEN try_strptime(p[2], '%Y%m%d') END AS d,
         CASE WHEN regexp_matches(trim(p[3]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[3]) AS INTEGER) END AS items,
         CASE WHEN regexp_matches(trim(p[4]), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN TRY_CAST(trim(p[4]) AS DECIMAL(18,2)) END AS amt,
         CASE WHEN regexp_matches(trim(p[4]), '^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})$')
              THEN TRY_CAST(trim(p[4]) AS DECIMAL(18,2)) END AS cents
  FROM numbered)
"""

USER_AMOUNTS_SQL = _PARSED_LINES + """
SELECT seq, p[1] AS "user", amt AS amount FROM parsed WHERE nf >= 4 AND amt IS NOT NULL
"""

USER_PRODUCTS_SQL = _PARSED_LINES + """
SELECT seq, p[1] AS "user", items AS products FROM parsed WHERE nf >= 3 AND items IS NOT NULL
"""

USER_ORDERS_SQL = _PARSED_LINES + """
SELECT seq, uid AS user_id, seq AS order_id, amt AS amount
FROM parsed WHERE nf >= 4 AND uid IS NOT NULL AND amt IS NOT NULL
"""

QUARANTINE_PURCHASE_LINES_SQL = _PARSED_LINES + """
SELECT seq, source_file, line_no, line, reason FROM (
  SELECT *, CASE WHEN line = '' THEN 'blank' WHEN nf < 4 THEN 'too_few_fields' WHEN uid IS NULL THEN 'bad_user'
                 WHEN d IS NULL THEN 'bad_date' WHEN items IS NULL THEN 'bad_products'
                 WHEN amt IS NULL THEN 'bad_amount' END AS reason
  FROM parsed)
WHERE reason IS NOT NULL
"""

PURCHASE_LINES_INGEST_SQL = _PARSED_LINES + """
SELECT seq, source_file, line_no, uid AS user_id, p[1] AS user_text, CAST(d AS TIMESTAMP) AS order_ts,
       items AS products, cents AS amount
FROM parsed
WHERE line <> '' AND nf >= 4 AND uid IS NOT NULL AND d IS NOT NULL AND items IS NOT NULL AND cents IS NOT NULL
"""

CUMULATIVE_SPEND_JOB_SQL = _PARSED_LINES + """
SELECT uid AS user_id, seq,
       CAST(SUM(amt) OVER (PARTITION BY uid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS total_spend
FROM parsed WHERE nf >= 4 AND uid IS NOT NULL AND amt IS NOT NULL
"""

PURCHASE_REPORT_JOB_SQL = _PARSED_LINES + """,
amounts AS (
  SELECT p[1] AS u, seq, amt, LAG(amt) OVER (PARTITION BY p[1] ORDER BY seq) AS prev
  FROM parsed WHERE nf >= 4 AND amt IS NOT NULL),
items AS (
  SELECT p[1] AS u, seq,
         SUM(items) OVER (PARTITION BY p[1] ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM parsed WHERE nf >= 3 AND items IS NOT NULL)
SELECT 'amount' AS branch, u AS "user", seq, CAST(amt AS VARCHAR) AS value,
       '(' || u || ',' || CAST(amt AS VARCHAR) || ')' AS rendered
FROM amounts WHERE prev IS NOT NULL AND ABS(amt - prev) > 20.00
UNION ALL
SELECT 'products', u, seq, CAST(CAST(total AS BIGINT) AS VARCHAR),
       '(' || u || ',' || CAST(CAST(total AS BIGINT) AS VARCHAR) || ')'
FROM items
"""

USER_KEY_VARIANTS_SQL = """
WITH t AS (
  SELECT string_split(line, ',')[1] AS raw FROM purchase_lines WHERE NOT starts_with(line, 'user')),
n AS (
  SELECT raw, TRY_CAST(trim(raw) AS BIGINT) AS user_id FROM t WHERE regexp_matches(trim(raw), '^[+-]?[0-9]+$'))
SELECT user_id, COUNT(DISTINCT raw) AS forms, COUNT(*) AS lines FROM n
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(DISTINCT raw) >= 2
"""
