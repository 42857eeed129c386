"""Queries and packaged jobs over user profiles (typed ``user_profiles`` and raw ``profile_lines``).

Every function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendtrail import tables
from spendtrail.operators import label_model as M
from spendtrail.operators import profiles as P
from spendtrail.plans import jobs
from spendtrail.session import fresh_dir
from spendtrail.sources import profiles as S


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.user_profiles(spark, data_dir)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.profile_lines(spark, data_dir)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw profile lines with exactly eight fields, as eight text columns."""
    return S.read_profiles(_lines(spark, data_dir))


def quarantine_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw profile lines (after each file's first) that do not have eight fields."""
    return S.quarantine_profile_lines(_lines(spark, data_dir))


def profile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw profile lines landed as a typed table, rejects written apart."""
    out = fresh_dir(spark, "profile_ingest")
    return jobs.profile_ingest(_lines(spark, data_dir), out).result


def city_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw profile lines to profiles per city, largest first."""
    out = fresh_dir(spark, "city_distribution_job")
    return jobs.city_distribution_job(_lines(spark, data_dir), out).result


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows per city as stored."""
    return P.count_by_city(_profiles(spark, data_dir))


def sort_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities ranked by profile count with a code-point tie-break."""
    return P.sort_city_counts(_profiles(spark, data_dir))


def city_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per city after folding case, spaces and accent encodings."""
    return P.city_counts_normalized(_profiles(spark, data_dir))


def model_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lean of each phone model's users toward gender, age and province values."""
    return P.model_preference(_profiles(spark, data_dir))


def make_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lean of each phone maker's users toward gender, age and province values."""
    return P.make_preference(_profiles(spark, data_dir))


def label_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of label-1 profiles per value of each attribute."""
    return P.label_rate_by_attribute(_profiles(spark, data_dir))


def label_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of profiles, described by up to three attributes, that carry label 1 unusually often."""
    return P.label_audiences(_profiles(spark, data_dir))


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids on several rows, and whether the copies disagree."""
    return P.duplicate_profiles(_profiles(spark, data_dir))


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with exact copies removed."""
    return P.distinct_profiles(_profiles(spark, data_dir))


def city_province_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities recorded under more than one province."""
    return P.city_province_conflicts(_profiles(spark, data_dir))


def label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile scored by a logistic model of its label."""
    return M.label_model(_profiles(spark, data_dir))


def profile_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean record per profile id, written and read back."""
    out = fresh_dir(spark, "profile_cleaning_job")
    return jobs.profile_cleaning_job(_profiles(spark, data_dir), out).result
