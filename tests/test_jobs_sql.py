"""Every deterministic job against its DuckDB statement, on the sf0.01 and odd tables."""

import os

import pytest

from itemsim import jobs, reference_sql
from sqlcompare import compare_frames, duck_connect

NAMES = sorted(reference_sql.QUERIES)
# Jobs whose job name differs from the function in itemsim.jobs.
FUNCTIONS = {"write_daily_partition": "write_catalog_segments_partition",
             "context_pair_weights_reference": "context_pair_weights_lopsided"}
# On the odd tables a conflicting vector id must fail the save instead.
FAILS_ON_ODD = {"save_and_reload_item_vectors"}


def _run(spark, folder, name):
    return getattr(jobs, FUNCTIONS.get(name, name))(spark, folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    con = duck_connect(sf001)
    msg = compare_frames(_run(spark, sf001, name), con.execute(reference_sql.QUERIES[name]))
    assert msg is None, msg


@pytest.mark.parametrize("name", [n for n in NAMES if n not in FAILS_ON_ODD])
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    con = duck_connect(folder)
    msg = compare_frames(_run(spark, folder, name), con.execute(reference_sql.QUERIES[name]))
    assert msg is None, msg


def test_conflicting_vectors_fail_the_save(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    with pytest.raises(ValueError, match="conflicting"):
        jobs.save_and_reload_item_vectors(spark, folder)
