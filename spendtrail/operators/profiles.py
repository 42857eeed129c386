"""User-profile analyses: city counts and ranks, attribute lean, label rates, data quality.

Profiles are eight text columns: pid, label, gender, age, province, city, make,
model. Values are compared exactly as stored unless a function says otherwise,
and every row counts, including repeated pids.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendtrail.session import fresh_dir
from spendtrail.sources.profiles import PROFILE_COLUMNS

LEAN_ATTRIBUTES = ("gender", "age", "province")
LABEL_ATTRIBUTES = ("gender", "age", "province", "city", "make", "model")


def count_by_city(profiles: DataFrame) -> DataFrame:
    """Profile rows per city as stored; a null city counts under the empty string."""
    return profiles.groupBy(F.coalesce(F.col("city"), F.lit("")).alias("city")).agg(
        F.count(F.lit(1)).alias("profiles")
    )


COUNT_BY_CITY_SQL = """
SELECT COALESCE(city, '') AS city, COUNT(*) AS profiles FROM user_profiles GROUP BY 1
"""


def rank_cities(counts: DataFrame) -> DataFrame:
    """Add ``position`` 1, 2, ... by count descending, ties by city in code-point order.

    The counts are sorted by range and written to the shared folder once, each row with
    its part and its place there. A part's offset, from one row per part, gives the position.
    """
    spark = counts.sparkSession
    ordered = counts.orderBy(F.col("profiles").desc(), F.col("city").asc())
    path = fresh_dir(spark, "ranked-cities")
    # A generated id holds the part above bit 33 and the row's place in the part below it.
    ordered.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_id").bitwiseAND((1 << 33) - 1)
    return placed.join(offsets, "_part").select(
        *counts.columns, (F.col("_offset") + place + 1).cast("int").alias("position")
    )


def sort_city_counts(profiles: DataFrame) -> DataFrame:
    return rank_cities(count_by_city(profiles))


SORT_CITY_COUNTS_SQL = """
SELECT city, profiles, CAST(ROW_NUMBER() OVER (ORDER BY profiles DESC, city ASC) AS INTEGER) AS position
FROM (SELECT COALESCE(city, '') AS city, COUNT(*) AS profiles FROM user_profiles GROUP BY 1)
"""


def fold_city_name(name: str | None) -> str:
    """NFC, surrounding white space removed, Unicode lower case; null becomes ``""``."""
    if name is None:
        return ""
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(StringType())
def _fold_city(names: pd.Series) -> pd.Series:
    return names.map(fold_city_name, na_action=None)


def city_counts_normalized(profiles: DataFrame) -> DataFrame:
    """Profiles per folded city name, with the number of raw spellings folded together.

    Rows are first counted per raw city (map-side combined), so the Python
    normalizer runs once per distinct spelling, not once per row.
    """
    raw = profiles.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    keyed = raw.withColumn("city_key", _fold_city(F.col("city")))
    return keyed.groupBy("city_key").agg(
        F.sum("_n").cast("bigint").alias("profiles"), F.count(F.lit(1)).alias("variants")
    )


CITY_COUNTS_NORMALIZED_SQL = """
SELECT lower(trim(nfc_normalize(COALESCE(city, '')))) AS city_key, COUNT(*) AS profiles,
       COUNT(DISTINCT city) + MAX(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS variants
FROM user_profiles GROUP BY 1
"""


def attribute_lean(profiles: DataFrame, by: str, attributes=LEAN_ATTRIBUTES) -> DataFrame:
    """For each attribute, how much more often a value occurs within each ``by`` group than overall.

    Rows with a null ``by`` or a null attribute value are left out of that
    attribute. lift = (count / rows of the group) / (rows with the value / all rows).
    """
    base = profiles.where(F.col(by).isNotNull())
    combos = base.groupBy(by, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    exploded = combos.select(by, "_n", F.inline(pairs)).where(F.col("value").isNotNull())
    counts = exploded.groupBy("attribute", by, "value").agg(F.sum("_n").cast("bigint").alias("count"))
    groups = counts.groupBy("attribute", by).agg(F.sum("count").alias("_group_rows"))
    values = counts.groupBy("attribute", "value").agg(F.sum("count").alias("_value_rows"))
    # One row per attribute, so this table is as small as the argument.
    totals = F.broadcast(counts.groupBy("attribute").agg(F.sum("count").alias("_all_rows")))
    share = F.col("count") / F.col("_group_rows")
    overall = F.col("_value_rows") / F.col("_all_rows")
    joined = counts.join(groups, ["attribute", by]).join(values, ["attribute", "value"]).join(totals, "attribute")
    return joined.select(
        "attribute",
        by,
        "value",
        "count",
        share.cast("double").alias(f"{by}_share"),
        overall.cast("double").alias("overall_share"),
        (share / overall).cast("double").alias("lift"),
    )


def model_preference(profiles: DataFrame) -> DataFrame:
    return attribute_lean(profiles, "model")


def make_preference(profiles: DataFrame) -> DataFrame:
    return attribute_lean(profiles, "make")


def _lean_sql(by: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {by} AS grp, {a} AS value FROM user_profiles "
        f"WHERE {by} IS NOT NULL AND {a} IS NOT NULL"
        for a in LEAN_ATTRIBUTES
    )
    return f"""
WITH t AS ({parts}),
c AS (SELECT attribute, grp, value, COUNT(*) AS count FROM t GROUP BY 1, 2, 3)
SELECT attribute, grp AS {by}, value, count,
       count / SUM(count) OVER (PARTITION BY attribute, grp) AS {by}_share,
       SUM(count) OVER (PARTITION BY attribute, value) / SUM(count) OVER (PARTITION BY attribute) AS overall_share,
       (count / SUM(count) OVER (PARTITION BY attribute, grp)) /
       (SUM(count) OVER (PARTITION BY attribute, value) / SUM(count) OVER (PARTITION BY attribute)) AS lift
FROM c
"""


MODEL_PREFERENCE_SQL = _lean_sql("model")
MAKE_PREFERENCE_SQL = _lean_sql("make")


def label_rate_by_attribute(profiles: DataFrame, attributes=LABEL_ATTRIBUTES) -> DataFrame:
    """Share of label-1 profiles per value of each attribute; null is a value of its own."""
    base = profiles.where(F.col("label").isin("0", "1"))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    exploded = base.select((F.col("label") == "1").cast("int").alias("_pos"), F.inline(pairs))
    out = exploded.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("_pos").cast("bigint").alias("positives")
    )
    return out.withColumn("rate", (F.col("positives") / F.col("profiles")).cast("double"))


LABEL_RATE_BY_ATTRIBUTE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, {a} AS value, COUNT(*) AS profiles, "
    f"CAST(SUM(CASE WHEN label = '1' THEN 1 ELSE 0 END) AS BIGINT) AS positives, "
    f"SUM(CASE WHEN label = '1' THEN 1 ELSE 0 END) / COUNT(*) AS rate "
    f"FROM user_profiles WHERE label IN ('0', '1') GROUP BY {a}"
    for a in LABEL_ATTRIBUTES
)


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Pids on two or more rows, with how many distinct versions (nulls equal to nulls)."""
    versions = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_pid = versions.groupBy("pid").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_pid.where(F.col("rows") >= 2).withColumn("conflicting", F.col("versions") > 1)


DUPLICATE_PROFILES_SQL = """
WITH v AS (SELECT pid, label, gender, age, province, city, make, model, COUNT(*) AS n
           FROM user_profiles GROUP BY ALL)
SELECT pid, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS versions, COUNT(*) > 1 AS conflicting
FROM v GROUP BY pid HAVING SUM(n) >= 2
"""


def distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Exact copies removed (all eight columns equal, null matching null); versions kept."""
    return profiles.select(*PROFILE_COLUMNS).distinct()


DISTINCT_PROFILES_SQL = """
SELECT DISTINCT pid, label, gender, age, province, city, make, model FROM user_profiles
"""


def city_province_conflicts(profiles: DataFrame) -> DataFrame:
    """Cities recorded under two or more provinces (both non-null, city not empty)."""
    base = profiles.where(F.col("city").isNotNull() & F.col("province").isNotNull() & (F.col("city") != ""))
    pairs = base.groupBy("city", "province").agg(F.count(F.lit(1)).alias("_n"))
    out = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("provinces"), F.sum("_n").cast("bigint").alias("rows")
    )
    return out.where(F.col("provinces") >= 2)


CITY_PROVINCE_CONFLICTS_SQL = """
SELECT city, COUNT(DISTINCT province) AS provinces, COUNT(*) AS rows FROM user_profiles
WHERE city IS NOT NULL AND province IS NOT NULL AND city <> ''
GROUP BY city HAVING COUNT(DISTINCT province) >= 2
"""


@F.pandas_udf(StringType())
def _tidy_city(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip(), na_action="ignore")


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """One record per ``pid``: the most frequent value of each column, one spelling per city, its usual province.

    Values lose surrounding white space, and empty ones count as missing. Cities that differ in case or
    composition are one city, in its most frequent spelling. Ties go to the smallest value. ``copies`` is
    the pid's number of rows, ``conflicts`` how many columns other than province had several values.

    Equal rows are counted before anything else is shuffled, so a pid with very many copies is no burden.
    """
    spark = profiles.sparkSession
    columns = [c for c in PROFILE_COLUMNS if c != "pid"]

    def written(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def usual(value: str) -> Column:
        """The value with the highest count ``n``, the smallest of several."""
        return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value))))

    tidy = lambda c: F.nullif(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))
    versions = written(
        profiles.groupBy("pid", *[(F.col(c) if c == "city" else tidy(c)).alias(c) for c in columns]).agg(F.count(F.lit(1)).alias("n")),
        "profile-versions",
    )
    # A row for each spelling of a city.
    spellings = versions.groupBy("city").agg(F.sum("n").alias("n")).select("city", "n", F.nullif(_tidy_city("city"), F.lit("")).alias("form"))
    spellings = written(spellings.where("form is not null").withColumn("key", F.lower("form")), "city-spellings")
    names = spellings.groupBy("key", "form").agg(F.sum("n").alias("n")).groupBy("key").agg(usual("form").alias("name"))
    known = written(spellings.join(names, "key").select("city", "name"), "city-names")
    rows = versions.join(known, "city", "left").drop("city").withColumnRenamed("name", "city")

    provinces = rows.where("city is not null").groupBy("city", "province").agg(F.sum("n").alias("n"))
    provinces = written(provinces.groupBy("city").agg(usual("province").alias("_usual")), "city-provinces")

    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ("pid", *columns)])
    values = rows.select("pid", "n", F.inline(entries)).groupBy("pid", "column", "value").agg(F.sum("n").alias("n"))
    of = lambda c, x: F.when(F.col("column") == c, x)
    present = lambda c: F.when((F.col("column") == c) & F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value")))
    several = [(F.count(of(c, F.col("value"))) > 1).cast("int") for c in columns if c != "province"]
    found = values.groupBy("pid").agg(
        *[F.min_by("value", present(c)).alias(c) for c in columns],
        F.sum(of("pid", F.col("n"))).alias("copies"),
        sum(several[1:], several[0]).alias("conflicts"),
    )
    return found.join(provinces, "city", "left").select(
        "pid", *[F.coalesce("_usual", c).alias(c) if c == "province" else c for c in columns], "copies", "conflicts"
    )


CLEAN_PROFILES_SQL = """
WITH t AS (
  SELECT pid, nullif(trim(label), '') AS label, nullif(trim(gender), '') AS gender, nullif(trim(age), '') AS age,
         nullif(trim(province), '') AS province, nullif(trim(nfc_normalize(city)), '') AS form,
         nullif(trim(make), '') AS make, nullif(trim(model), '') AS model FROM user_profiles),
names AS (
  SELECT lower(form) AS key, form AS city FROM t WHERE form IS NOT NULL GROUP BY form
  QUALIFY ROW_NUMBER() OVER (PARTITION BY lower(form) ORDER BY COUNT(*) DESC, form) = 1),
r AS (SELECT t.*, city FROM t LEFT JOIN names ON lower(form) = key),
p AS (
  SELECT city, province FROM r WHERE city IS NOT NULL AND province IS NOT NULL GROUP BY city, province
  QUALIFY ROW_NUMBER() OVER (PARTITION BY city ORDER BY COUNT(*) DESC, province) = 1),
u AS (UNPIVOT (SELECT pid, label, gender, age, province, city, make, model FROM r)
      ON label, gender, age, province, city, make, model INTO NAME c VALUE v),
b AS (
  SELECT pid, c, v, COUNT(*) OVER (PARTITION BY pid, c) AS distinct_values FROM u GROUP BY pid, c, v
  QUALIFY ROW_NUMBER() OVER (PARTITION BY pid, c ORDER BY COUNT(*) DESC, v) = 1),
w AS (
  SELECT r.pid, COUNT(*) AS copies FROM r GROUP BY r.pid),
x AS (
  SELECT w.pid, copies, MAX(v) FILTER (c = 'label') AS label, MAX(v) FILTER (c = 'gender') AS gender,
         MAX(v) FILTER (c = 'age') AS age, MAX(v) FILTER (c = 'province') AS province, MAX(v) FILTER (c = 'city') AS city,
         MAX(v) FILTER (c = 'make') AS make, MAX(v) FILTER (c = 'model') AS model,
         CAST(COUNT(*) FILTER (c <> 'province' AND distinct_values > 1) AS INTEGER) AS conflicts
  FROM w LEFT JOIN b USING (pid) GROUP BY w.pid, copies)
SELECT pid, label, gender, age, COALESCE(p.province, x.province), city, make, model, copies, conflicts
FROM x LEFT JOIN p USING (city)
"""


def label_audiences(profiles: DataFrame, attributes=LABEL_ATTRIBUTES, percent: int = 1, most_conditions: int = 3) -> DataFrame:
    """Groups of profiles, set by up to ``most_conditions`` attribute values, that carry label 1 unusually often.

    An audience holds at least ``percent`` % of the rows labelled 0 or 1, and its share of label 1 is higher
    than that of all those rows and of every audience that drops some of its conditions. Values are compared
    in composed lower-case form without surrounding white space; missing ones set no condition.

    An attribute has at most ``100 / percent`` values common enough to appear in an audience, and so has every
    combination of attributes. Equal rows are counted first and all other values blanked before combinations are
    counted, so what remains to compare is a few thousand rows for any number of profiles.
    """
    names = list(attributes)
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("members", "positives")]
    rows = profiles.where(F.col("label").isin("0", "1")).groupBy(*names)
    rows = rows.agg(F.count(F.lit(1)).alias("members"), F.sum((F.col("label") == "1").cast("bigint")).alias("positives"))
    folded = rows.select(*[F.nullif(_fold_city(c), F.lit("")).alias(c) for c in names], "members", "positives")
    path = fresh_dir(profiles.sparkSession, "attribute-values")
    folded.groupBy(*names).agg(*sums).write.parquet(path)
    counted = profiles.sparkSession.read.parquet(path)

    everyone, labelled = counted.agg(*sums).first()
    common = 100 * F.col("members") >= percent * F.lit(everyone or 0)
    entries = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in names])
    values = counted.select("members", F.inline(entries)).where("value is not null").groupBy("attribute", "value")
    kept: dict[str, list[str]] = {c: [] for c in names}
    for row in values.agg(sums[0]).where(common).collect():
        kept[row.attribute].append(row.value)
    blanked = counted.select(*[F.when(F.col(c).isin(kept[c]), F.col(c)).alias(c) for c in names], "members", "positives")

    sets = [list(chosen) for size in range(most_conditions + 1) for chosen in combinations(names, size)]
    missing = [((F.grouping(c) == 0) & F.col(c).isNull()).cast("int") for c in names]
    groups = blanked.groupingSets([[F.col(c) for c in chosen] for chosen in sets], *names)
    groups = groups.agg(*sums, sum(missing[1:], missing[0]).alias("missing")).where(common & (F.col("missing") == 0))
    path = fresh_dir(profiles.sparkSession, "audiences")
    groups.select(*names, "members", "positives").write.parquet(path)
    groups = profiles.sparkSession.read.parquet(path)

    key = lambda chosen: F.array(*[F.coalesce(F.col(c), F.lit("")) if c in chosen else F.lit("") for c in names])
    own = key(names)
    wider = groups.select(own.alias("wider"), F.col("members").alias("_m"), F.col("positives").alias("_p"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    higher = F.bool_and(exact("positives", "_m") > exact("_p", "members"))
    found = (
        groups.withColumn("wider", F.explode(F.array_except(F.array(*[key(chosen) for chosen in sets]), F.array(own))))
        .join(wider, "wider")
        .groupBy(*names, "members", "positives")
        .agg(higher.alias("higher"))
        .where("higher")
    )
    rate = F.col("positives") / F.col("members")
    overall = (labelled or 0) / (everyone or 1)
    return found.select(*names, "members", "positives", rate.alias("rate"), F.try_divide(rate, F.lit(float(overall))).alias("lift"))


_FOLDED = ", ".join(f"nullif(lower(trim(nfc_normalize({a}))), '') AS {a}" for a in LABEL_ATTRIBUTES)
_NAMES = ", ".join(LABEL_ATTRIBUTES)
# Bit i of ``conditions``, from the left, tells whether attribute i is set.
LABEL_AUDIENCES_SQL = f"""
WITH t AS (SELECT CAST(label = '1' AS BIGINT) AS y, {_FOLDED} FROM user_profiles WHERE label IN ('0', '1')),
g AS (SELECT {_NAMES}, COUNT(*) AS members, CAST(SUM(y) AS BIGINT) AS positives, 63 - GROUPING({_NAMES}) AS conditions
      FROM t GROUP BY CUBE ({_NAMES}) HAVING 100 * COUNT(*) >= (SELECT COUNT(*) FROM t)),
a AS (SELECT * FROM g WHERE bit_count(conditions) <= 3
      AND {" AND ".join(f"(conditions & {32 >> i} = 0 OR {a} IS NOT NULL)" for i, a in enumerate(LABEL_ATTRIBUTES))})
SELECT {_NAMES}, members, positives, positives / members AS rate,
       positives / members / (SELECT AVG(y) FROM t) AS lift
FROM a WHERE conditions > 0 AND NOT EXISTS (
  SELECT 1 FROM a AS w WHERE w.conditions <> a.conditions AND w.conditions & a.conditions = w.conditions
  AND {" AND ".join(f"(w.{a} IS NULL OR w.{a} = a.{a})" for a in LABEL_ATTRIBUTES)}
  AND w.positives * a.members >= a.positives * w.members)
"""
