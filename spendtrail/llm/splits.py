"""Held-out splits by document id, the same on every run and cluster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """``crc32`` of the id as text, modulo ``parts``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
