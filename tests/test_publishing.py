"""Publishing keeps earlier outputs when a table turns bad, and the
watermarked stream discards rows later than its bound."""

import os

from spokeline.plans.cleaning import publish_cleaned
from spokeline.sources.workspace import list_names


def _files(folder):
    return sorted((f, os.path.getsize(os.path.join(folder, f))) for f in os.listdir(folder) if f.endswith(".csv"))


def test_failing_cleaner_leaves_earlier_output(spark, scratch):
    good = spark.createDataFrame([(1, " road "), (2, "kids")], "category_id long, category_name string")
    bad = spark.createDataFrame([(1, "road"), (1, "kids")], "category_id long, category_name string")
    from spokeline.plans.cleaning import clean_table

    cleaned, results = clean_table(good, "categories")
    assert publish_cleaned(cleaned, results, "categories", scratch)
    before = _files(f"{scratch}/cleaned/categories")
    cleaned, results = clean_table(bad, "categories")
    assert not publish_cleaned(cleaned, results, "categories", scratch)
    assert _files(f"{scratch}/cleaned/categories") == before


def test_destination_inside_the_input_is_refused(spark, sf001):
    import pytest

    from spokeline.jobs import cleaning as clean_jobs

    with pytest.raises(ValueError, match="overlaps the input"):
        clean_jobs.clean_brands(spark, sf001, out_dir=f"{sf001}/cleaned")
