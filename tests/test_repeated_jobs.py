"""Jobs do their work on every call and leave earlier results readable."""

from farebox.plans import lake, trips
from farebox.plans.workspace import workspace


def test_a_second_run_stages_anew_and_keeps_the_first_result(spark, sf001):
    first = trips.raw_to_staging(spark, sf001)
    root = workspace(spark, sf001).staging_root
    second = trips.raw_to_staging(spark, sf001)
    assert workspace(spark, sf001).staging_root != root
    assert first.count() == second.count() > 0


def test_marts_are_rebuilt_on_every_run(spark, sf001):
    first = trips.staging_to_marts(spark, sf001)
    root = workspace(spark, sf001).curated_root
    second = trips.staging_to_marts(spark, sf001)
    assert workspace(spark, sf001).curated_root != root
    assert sorted(first.collect()) == sorted(second.collect())


def test_landing_again_replaces_the_month(spark, sf001):
    first, second = lake.land_raw_month(spark, sf001), lake.land_raw_month(spark, sf001)
    assert first.collect() == second.collect()


def test_a_session_without_a_checkpoint_folder_works(scratch):
    import os
    import subprocess
    import sys

    code = (
        "from pyspark.sql import SparkSession\n"
        "from farebox.session import stored\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "print('rows', stored(spark.range(3), 'test').count())\n"
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    plain = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": repo}  # no defaults file there
    run = subprocess.run([sys.executable, "-c", code], env=plain, capture_output=True, text=True, timeout=120)
    assert "rows 3" in run.stdout, run.stderr[-2000:]
