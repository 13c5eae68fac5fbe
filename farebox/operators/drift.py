"""How a newly delivered file differs from the one before, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.numeric import percent, round_half_away

# Columns that hold codes, where a value never seen before matters.
CODE_COLUMNS = ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")


def _code(name: str, kind: T.DataType) -> Column:
    """A value as text that is equal where values are: numbers by value whatever their type, text as it is."""
    c = F.col(f"`{name}`")
    if not isinstance(kind, T.NumericType):
        return F.concat(F.lit("text "), c.cast("string"))
    whole = c.try_cast("decimal(38,0)")
    return F.concat(F.lit("number "), F.when(whole == c, whole.cast("string")).otherwise(c.cast("double").cast("string")))


def _contents(rows: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Rows and missing values per column, and per code where a column holds codes, in one pass."""
    known = {name.lower() for name in codes}
    cells = []
    for field in rows.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(field.dataType, (T.FloatType, T.DoubleType)) else c.isNull()
        code = F.when(~missing, _code(field.name, field.dataType)) if field.name.lower() in known else F.lit(None)
        cells.append(F.struct(
            F.lit(field.name.lower()).alias("name"), code.cast("string").alias("code"), missing.cast("int").alias("missing")
        ))
    return rows.select(F.inline(F.array(*cells))).groupBy("name", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("missing").alias("missing")
    )


def feed_drift(new: DataFrame, previous: DataFrame, codes: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """One row per column of either file: its types, what changed, missing shares, and codes never seen before.

    ``change`` is the first that applies of added, removed, retyped, renamed
    (spelt otherwise) and same; names that differ only in case are one column.
    NaN counts as missing.  A file without rows has no missing shares.
    """
    fields = [{f.name.lower(): f for f in rows.schema.fields} for rows in (new, previous)]
    listing = []
    for name in dict.fromkeys([*fields[0], *fields[1]]):
        now, before = (found.get(name) for found in fields)
        change = (
            "added" if before is None else "removed" if now is None
            else "retyped" if now.dataType != before.dataType
            else "renamed" if now.name != before.name else "same"
        )
        types = [f and f.dataType.simpleString() for f in (before, now)]
        listing.append((name, (now or before).name, *types, change, name in {c.lower() for c in codes}))
    columns = new.sparkSession.createDataFrame(
        listing, "name string, column_name string, previous_type string, new_type string, change string, coded boolean"
    )
    sides = _contents(new, codes).withColumn("side", F.lit("new")).unionByName(
        _contents(previous, codes).withColumn("side", F.lit("previous"))
    )
    per_code = sides.groupBy("name", "code").agg(*[
        F.sum(F.when(F.col("side") == side, F.col(value))).alias(f"{side}_{value}")
        for side in ("new", "previous") for value in ("rows", "missing")
    ])
    fresh = F.col("code").isNotNull() & F.col("previous_rows").isNull()
    per_column = per_code.groupBy("name").agg(
        F.count_if(fresh).alias("fresh"),
        *[F.sum(f"{side}_{value}").alias(f"{side}_{value}") for side in ("new", "previous") for value in ("rows", "missing")],
    )
    return columns.join(per_column, "name", "left").select(
        "column_name", "previous_type", "new_type", "change",
        round_half_away(percent("previous_missing", "previous_rows"), 2).alias("previous_null_pct"),
        round_half_away(percent("new_missing", "new_rows"), 2).alias("new_null_pct"),
        F.when(F.col("coded"), F.coalesce("fresh", F.lit(0))).alias("new_codes"),
    )
