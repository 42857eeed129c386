"""The command-line runner writes a query's result as Parquet."""

from __future__ import annotations

import os

import pytest

from spendtrail import tables
from spendtrail.__main__ import TEXT_JOBS, find_query, main, run_text_job
from spendtrail.operators import profiles as P
from tests.compare import assert_matches_sql


def test_runs_a_query_to_parquet(spark, tiny_dir, scratch_dir):
    out = os.path.join(scratch_dir, "cities")
    assert main(["sort_city_counts", tiny_dir, out]) == 0
    assert_matches_sql(spark.read.parquet(out), tiny_dir, P.SORT_CITY_COUNTS_SQL)
    assert tables.user_profiles(spark, tiny_dir).count() == sum(r.profiles for r in spark.read.parquet(out).collect())


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        find_query("no_such_query")


# Made-up purchase files: user, day, items, amount; the second file has a header and a bad line.
FILES = {"a b.txt": "1,20240105,2,10.50\n2,20240105,1,3.00\n", "later/c.txt": "user,day,items,amount\n1,20240106,1,4.50\nbad\n"}


@pytest.fixture()
def landing(scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as file:
            file.write(text)
    return root


def test_text_folder_to_running_spend(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "spend")
    assert main(["--text", "cumulative_spend_job", landing, out]) == 0
    rows = spark.read.parquet(f"{out}/running").orderBy("seq").collect()
    assert [(r.user_id, float(r.total_spend)) for r in rows] == [(1, 10.5), (2, 3.0), (1, 15.0)]


@pytest.mark.parametrize("name", [n for n in TEXT_JOBS if n != "cumulative_spend_job"])
def test_every_text_job_runs(spark, landing, scratch_dir, name):
    run_text_job(spark, name, landing, os.path.join(scratch_dir, "out")).collect()


def test_text_ingest_takes_new_files_only(spark, landing, scratch_dir):
    out = os.path.join(scratch_dir, "typed")
    run_text_job(spark, "purchase_text_ingest", landing, out)
    with open(os.path.join(landing, "d.txt"), "w") as file:
        file.write("3,20240107,1,1.25\n")
    rows = run_text_job(spark, "purchase_text_ingest", landing, out).orderBy("seq").collect()
    assert [(r.seq, r.source_file, r.user_id) for r in rows][-1] == (5, "d.txt", 3)
    assert sorted(r.user_id for r in rows) == [1, 1, 2, 3]


def test_unknown_text_job_is_refused(spark, landing, scratch_dir):
    with pytest.raises(SystemExit):
        run_text_job(spark, "sort_city_counts", landing, scratch_dir)
