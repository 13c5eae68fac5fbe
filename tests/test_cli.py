"""The command line runs both batch jobs and prints their figures."""

import json

from farebox.__main__ import main
from tests.trips_fixtures import trip, trips_df


def test_cli_runs_both_jobs(spark, sf001, scratch, capsys):
    assert main([
        "raw-to-staging", "--raw", f"{sf001}/trips_raw.parquet",
        "--staging", f"{scratch}/staging", "--source-month", "2024-02",
    ]) == 0
    staged = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert staged["initial_count"] == spark.read.parquet(f"{sf001}/trips_raw.parquet").count()
    assert staged["final_count"] == staged["total_trips"] > 0
    assert main(["staging-to-marts", "--staging", f"{scratch}/staging", "--curated", f"{scratch}/curated"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert set(counts) == {"daily_summary", "hourly_patterns", "payment_analysis", "distance_analysis", "location_analysis"}


def test_cli_refreshes_a_lake_and_takes_the_run_back(spark, scratch, capsys):
    trips_df(spark, [trip(), trip(payment_type=2)]).write.parquet(f"{scratch}/delivered")
    assert main(["refresh", "--root", f"{scratch}/lake", "--raw", f"{scratch}/delivered", "--month", "2024-02"]) == 0
    done = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert done["version"] == 1 and {"raw/2024-02", "staging/2024-02", "marts", "typed", "exports"} < set(done["folders"])
    assert main(["take-back", "--root", f"{scratch}/lake", "--version", "1"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"version": 2, "folders": {}}
