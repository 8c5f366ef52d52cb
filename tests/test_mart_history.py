"""The race_results table kept drop by drop equals its one-pass description, and
affected_seasons returns exactly the stored rows of the seasons a drop touched."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from tests.conftest import data_dir


def same(a, b):
    cols = [c for c in a.columns if c != "created_date"]
    a, b = a.select(cols), b.select(cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_race_results_equal_one_pass_history(spark, scale):
    folder = data_dir(scale)
    stored = jobs.refresh_race_results(spark, folder)
    state = jobs.feed(spark, folder)
    assert same(stored, state.race_results_table())
    newest = state.drops[-1]
    touched = stored.where(F.col("result_file_date") == newest).select("race_year").distinct()
    expected = stored.join(touched, "race_year", "left_semi")
    assert same(jobs.affected_seasons(spark, folder), expected)
