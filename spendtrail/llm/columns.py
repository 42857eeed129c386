"""Column expressions on text shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_between(text: Column, separators: str) -> Column:
    """The text's words: what lies between runs of the regular expression class ``separators``.

    A null text has no words.
    """
    return F.coalesce(F.array_remove(F.split(text, f"{separators}+"), ""), F.array().cast("array<string>"))


def spaced_words(text: Column) -> Column:
    """Words separated by ASCII white space."""
    return words_between(text, r"[ \t-\r]")


def row_key(*columns: str) -> Column:
    """One number for a row's content. Rows that are equal in these columns share it."""
    return F.xxhash64(*columns)
