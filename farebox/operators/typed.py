"""Typed-table contracts: fixed decimals, bounded text and NOT NULL columns.

Spark's own casts neither refuse over-long text nor report which value broke a
rule, so each rule is an explicit column test.  One narrow pass gives both the
rows that load and one reject row per offending value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import TypedColumn

NULL_IN_NOT_NULL = "null in NOT NULL column"
NUMERIC_OVERFLOW = "numeric overflow"
VALUE_TOO_LONG = "value too long"

_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")
_VARCHAR = re.compile(r"varchar\((\d+)\)")


def _rounded(c: Column, scale: int) -> Column:
    # Halves away from zero, after removing binary noise at 9 places.
    return F.round(c.try_cast("decimal(38,9)"), scale)


def typed_value(col: TypedColumn) -> Column:
    """The value as it is stored in the typed table (null where a rule fails)."""
    c = F.col(col.name)
    dec = _DECIMAL.fullmatch(col.sql_type)
    if dec:
        precision, scale = int(dec.group(1)), int(dec.group(2))
        return _rounded(c, scale).try_cast(f"decimal({precision},{scale})")
    if _VARCHAR.fullmatch(col.sql_type):
        return F.make_valid_utf8(c.cast("string"))
    return c.try_cast(col.sql_type)


def rule_broken(col: TypedColumn) -> Column:
    """The first rule the value breaks, in the order null, overflow, length; else null."""
    c = F.col(col.name)
    expr = F.when(F.lit(col.not_null) & c.isNull(), NULL_IN_NOT_NULL)
    dec = _DECIMAL.fullmatch(col.sql_type)
    if dec:
        precision, scale = int(dec.group(1)), int(dec.group(2))
        # Same decimal type on both sides, so the comparison never rescales.
        limit = F.lit(10 ** (precision - scale)).cast(f"decimal(38,{scale})")
        rounded = _rounded(c, scale)
        too_big = (c.isNotNull() & rounded.isNull()) | (F.abs(rounded) >= limit)
        expr = expr.when(too_big, NUMERIC_OVERFLOW)
    elif col.sql_type in ("int", "bigint"):
        expr = expr.when(c.isNotNull() & c.try_cast(col.sql_type).isNull(), NUMERIC_OVERFLOW)
    varchar = _VARCHAR.fullmatch(col.sql_type)
    if varchar:
        expr = expr.when(F.char_length(F.make_valid_utf8(c.cast("string"))) > int(varchar.group(1)), VALUE_TOO_LONG)
    return expr


def _reasons(contract: tuple[TypedColumn, ...]) -> Column:
    return F.filter(
        F.array(
            *[
                F.struct(
                    F.lit(col.name).alias("colname"),
                    F.lit(col.sql_type).alias("type"),
                    F.col(col.name).cast("string").alias("raw_field_value"),
                    rule_broken(col).alias("err_reason"),
                )
                for col in contract
            ]
        ),
        lambda x: x["err_reason"].isNotNull(),
    )


def typed_rows(mart: DataFrame, contract: tuple[TypedColumn, ...]) -> DataFrame:
    """Rows that meet every rule, cast to the typed contract, columns by name."""
    ok = mart.where(F.size(_reasons(contract)) == 0)
    return ok.select(*[typed_value(col).alias(col.name) for col in contract])


def typed_rejects(
    mart: DataFrame, contract: tuple[TypedColumn, ...], table_name: str, file_column: str = "source_file"
) -> DataFrame:
    """One row per value breaking its rule: table_name, filename, colname, type, raw_field_value, err_reason.

    ``file_column`` names the column holding the file each mart row was read from.
    """
    return mart.select(
        F.lit(table_name).alias("table_name"),
        F.col(file_column).alias("filename"),
        F.inline(_reasons(contract)),
    )
