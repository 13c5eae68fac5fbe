"""Landing, external tables and CSV exports."""

import csv
import glob

from farebox.plans import lake, trips
from farebox.operators import reports
from farebox.plans.workspace import workspace
from farebox.sources.export import export_csv
from farebox.sources.raw import land_raw_month
from farebox.sources.staging import read_staging


def test_landing_replaces_only_its_month(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/trips_raw.parquet")
    first = land_raw_month(raw, scratch, 2024, 2).first()
    land_raw_month(raw.limit(10), scratch, 2024, 3).collect()
    again = land_raw_month(raw, scratch, 2024, 2).first()
    assert (first["row_count"], again["row_count"]) == (raw.count(), raw.count())
    assert spark.read.parquet(scratch).where("month = 3").count() == 10


def test_landing_month_defaults_from_as_of(spark, sf001, scratch):
    import datetime as dt

    raw = spark.read.parquet(f"{sf001}/trips_raw.parquet").limit(5)
    row = land_raw_month(raw, scratch, as_of=dt.datetime(2024, 4, 30)).first()
    assert (row["year"], row["month"], row["row_count"]) == (2024, "03", 5)


def test_external_tables_union_columns_and_flag_partitions(spark, sf001):
    listing = lake.register_external_tables(spark, sf001).collect()
    again = lake.register_external_tables(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, listing))
    cols = {(r["table_name"], r["column_name"]): r for r in listing}
    raw_cols = [c for t, c in cols if t == "raw_trips"]
    assert [c.lower() for c in raw_cols].count("airport_fee") == 1
    assert ("raw_trips", "cbd_congestion_fee") in cols
    assert cols[("raw_trips", "passenger_count")]["data_type"] == "double"
    assert cols[("staging_trips", "source_month")]["is_partition"] is True
    assert cols[("raw_trips", "month")]["data_type"] == "string"
    months = {r[0] for r in spark.sql("SELECT DISTINCT month FROM " + _raw_table(spark)).collect()}
    assert months == {"02", "03"}
    assert cols[("daily_summary", "day_type")]["is_partition"] is True
    assert cols[("daily_summary", "total_trips")]["is_partition"] is False
    assert {t for t, _ in cols} == {
        "raw_trips", "staging_trips", "daily_summary", "hourly_patterns",
        "payment_analysis", "distance_analysis", "location_analysis",
    }


def _raw_table(spark):
    dbs = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("farebox_lake_")]
    return f"`{dbs[-1]}`.raw_trips"


def test_csv_export_keeps_report_order_and_header(spark, sf001, scratch):
    daily = workspace(spark, sf001).marts().daily_summary
    report = reports.daily_volume_bands(daily).drop("metric_category")
    export_csv(report, f"{scratch}/bands")
    files = glob.glob(f"{scratch}/bands/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == report.columns
    assert [r[0] for r in rows[1:]] == [str(r["pickup_date"]) for r in report.collect()]


def test_export_summary_counts(spark, sf001):
    out = {r["export_name"]: r for r in lake.export_report_csv(spark, sf001).collect()}
    assert out["daily_volume_bands"]["row_count"] == trips.daily_volume_bands(spark, sf001).count()
    assert out["trip_reconciliation"]["column_names"].startswith("validation_type,")
    assert out["payment_totals"]["column_names"].startswith("payment_type_records,")


def test_scan_raw_month_reads_one_month_with_declared_types(spark, sf001, scratch):
    from farebox.sources.raw import scan_raw_month

    land_raw_month(spark.read.parquet(f"{sf001}/trips_raw.parquet"), scratch, 2024, 2).collect()
    nxt = spark.read.parquet(f"{sf001}/trips_raw_next.parquet")
    land_raw_month(nxt, scratch, 2024, 3).collect()
    march = scan_raw_month(spark, scratch, 2024, 3)
    assert march.count() == nxt.count()
    assert dict(march.dtypes)["passenger_count"] == "double"
    assert "Airport_fee" in march.columns and "cbd_congestion_fee" in march.columns


def test_every_registered_table_returns_every_stored_row(spark, sf001):
    listing = lake.register_external_tables(spark, sf001).collect()
    database = _raw_table(spark).split(".")[0]
    stored = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("trips_raw", "trips_raw_next")]
    raw = spark.table(f"{database}.raw_trips")
    rows = raw.collect()
    assert len(rows) == sum(month.count() for month in stored)
    assert sum(r["passenger_count"] or 0 for r in rows) == sum(
        month.selectExpr("sum(passenger_count)").first()[0] for month in stored
    )
    assert {(r["dataset"], r["year"], r["month"]) for r in rows} == {("nyc_taxi", 2024, "02"), ("nyc_taxi", 2024, "03")}
    assert raw.where("month = '03' and cbd_congestion_fee is not null").count() > 0
    layers = workspace(spark, sf001).two_months()
    for name in {r["table_name"] for r in listing} - {"raw_trips"}:
        staging = read_staging(spark, layers["staging"])
        rows = staging if name == "staging_trips" else spark.read.parquet(f"{layers['curated']}/{name}")
        assert len(spark.table(f"{database}.{name}").collect()) == rows.count()


def test_registering_again_shows_a_month_that_landed_since(spark, sf001, scratch):
    from farebox.sources.catalog import ExternalTable, register_external_tables

    table = ExternalTable("raw_again", scratch, ("dataset", "year", "month"), written_at=3)
    counts = []
    for month, name in ((2, "trips_raw"), (3, "trips_raw_next"), (4, "trips_raw_next")):
        land_raw_month(spark.read.parquet(f"{sf001}/{name}.parquet").limit(10), scratch, 2024, month).collect()
        register_external_tables(spark, "registered_again", [table])
        counts.append(len(spark.table("registered_again.raw_again").collect()))
    assert counts == [10, 20, 30]
