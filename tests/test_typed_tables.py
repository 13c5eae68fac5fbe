"""Typed-table loads: decimals at their scale, bounded text, NOT NULL, and rejects kept apart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.operators.typed import (
    NULL_IN_NOT_NULL, NUMERIC_OVERFLOW, VALUE_TOO_LONG, typed_rejects, typed_rows,
)
from farebox.schemas import TYPED_MARTS, TypedColumn
from farebox.plans import lake


def test_rows_that_meet_the_contract_load_rounded(spark):
    contract = (TypedColumn("k", "varchar(5)", True), TypedColumn("v", "decimal(6,2)"))
    df = spark.createDataFrame([("a", 1.005), ("b", -2.675), ("c", None)], "k string, v double")
    out = sorted(tuple(r) for r in typed_rows(df, contract).collect())
    assert out == [("a", Decimal("1.01")), ("b", Decimal("-2.68")), ("c", None)]


def test_each_broken_value_gets_its_first_reason(spark):
    # A tighter contract than the real one, so that every rule fires.
    contract = (
        TypedColumn("k", "varchar(3)", True),
        TypedColumn("v", "decimal(4,2)"),
        TypedColumn("n", "bigint", True),
    )
    df = spark.createDataFrame(
        [("ok", 1.0, 1), ("long", 1.0, 1), (None, 99.999, 1), ("x", 100.0, None)],
        "k string, v double, n bigint",
    ).withColumn("source_file", F.lit("part-0.parquet"))
    rejects = sorted((tuple(r) for r in typed_rejects(df, contract, "t").collect()), key=str)
    assert rejects == sorted([
        ("t", "part-0.parquet", "k", "varchar(3)", "long", VALUE_TOO_LONG),
        ("t", "part-0.parquet", "k", "varchar(3)", None, NULL_IN_NOT_NULL),
        ("t", "part-0.parquet", "v", "decimal(4,2)", "99.999", NUMERIC_OVERFLOW),
        ("t", "part-0.parquet", "v", "decimal(4,2)", "100.0", NUMERIC_OVERFLOW),
        ("t", "part-0.parquet", "n", "bigint", None, NULL_IN_NOT_NULL),
    ], key=str)
    assert [r["k"] for r in typed_rows(df.drop("source_file"), contract).collect()] == ["ok"]


def test_value_just_below_the_limit_loads(spark):
    contract = (TypedColumn("v", "decimal(4,2)"),)
    df = spark.createDataFrame([(99.994,)], "v double")
    assert typed_rows(df, contract).first()[0] == Decimal("99.99")


def test_real_marts_load_without_rejects(spark, sf001):
    typed = lake.load_typed_marts(spark, sf001)
    assert [f.name for f in typed.schema.fields] == [c.name for c in TYPED_MARTS["daily_summary"]]
    assert dict(typed.dtypes)["total_revenue"] == "decimal(12,2)"
    assert lake.typed_load_rejects(spark, sf001).count() == 0
    assert typed.where(F.col("pickup_date") == dt.date(2024, 2, 5)).count() == 1
