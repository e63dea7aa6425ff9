"""Cleaning and validation of raw store sales lines.

A raw line carries nine text cells.  Cleaning turns them into the typed
nine-column sales row: the location loses stray punctuation, the product id
keeps its first run of digits, the four dollar amounts become exact decimals
and the date text becomes a date.  Every step is a built-in expression, so a
whole file is cleaned in one scan with no shuffle and no Python.

A line is valid when its location is present, no stored text is longer than
the table allows (50 characters), and product id, amounts and date all came
out non-null.  Invalid lines either stop the job (the default, as a plain
loader would) or are split off with the first failing field as the reason.
Nothing is ever deduplicated: identical lines are separate sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_location, first_digit_run, iso_date, money, product_number
from tillroll.operators.rows import rows_where
from tillroll.schemas import MONEY_COLUMNS, SALES_COLUMNS

# Longest text the sales table stores in store_id, store_location and
# product_category.
MAX_TEXT = 50

LINE_KEY = ["file_name", "arrived_at", "line_no"]
INVALID_LINE_MESSAGE = "invalid sales line"


def clean_store_locations(raw: DataFrame, key: list[str] = LINE_KEY, column: str = "store_location") -> DataFrame:
    """Raw and cleaned location of every line (``<column>_raw`` and ``<column>``)."""
    return raw.select(*key, F.col(column).alias(f"{column}_raw"), clean_location(column).alias(column))


def extract_product_ids(raw: DataFrame, key: list[str] = LINE_KEY) -> DataFrame:
    """Raw product id, its first digit run, and that run as an int."""
    text = first_digit_run("product_id")
    return raw.select(*key, F.col("product_id").alias("product_id_raw"), text.alias("product_id_text")).withColumn(
        "product_id", product_number("product_id_text")
    )


def parse_money_amounts(raw: DataFrame, key: list[str] = LINE_KEY, columns: list[str] = MONEY_COLUMNS) -> DataFrame:
    """The dollar amount columns of every line as exact decimal(18,2)."""
    return raw.select(*key, *[money(c).alias(c) for c in columns])


def _typed_columns() -> dict[str, Column]:
    return {
        "store_id": F.col("store_id"),
        "store_location": clean_location("store_location"),
        "product_category": F.col("product_category"),
        "product_id": product_number(first_digit_run("product_id")),
        **{c: money(c) for c in MONEY_COLUMNS},
        "date": iso_date("date"),
    }


def _too_long(c: Column) -> Column:
    return F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))


def _failure_tests(raw_location: Column) -> list[tuple[str, Column]]:
    """(field, fails) in the order the reason reports them."""
    too_long = _too_long
    return [
        ("store_id", too_long(F.col("store_id"))),
        ("store_location", raw_location.isNull() | too_long(F.col("store_location"))),
        ("product_category", too_long(F.col("product_category"))),
        ("product_id", F.col("product_id").isNull()),
        *[(c, F.col(c).isNull()) for c in MONEY_COLUMNS],
        ("date", F.col("date").isNull()),
    ]


def typed_sales(raw: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """Cleaned and typed lines with a ``reason`` column.

    ``reason`` is null for a valid line, else the name of the first failing
    field.  The ``keep`` columns (the line key by default) and the nine raw
    texts (prefixed ``raw_``) are carried along for quarantine.
    """
    typed = raw.select(
        *keep,
        *[F.col(c).alias(f"raw_{c}") for c in SALES_COLUMNS],
        *[expr.alias(name) for name, expr in _typed_columns().items()],
    )
    reason = F.lit(None).cast("string")
    for field, fails in reversed(_failure_tests(F.col("raw_store_location"))):
        reason = F.when(fails, F.lit(field)).otherwise(reason)
    return typed.withColumn("reason", reason)


def valid_sales(typed: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """The valid lines of ``typed_sales``, with the typed nine columns."""
    lines = typed.select(*keep, *SALES_COLUMNS, "reason")
    return rows_where(lines, lambda r: r["reason"].isNull()).select(*keep, *SALES_COLUMNS)


def invalid_sales(typed: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """The invalid lines of ``typed_sales``: raw texts unchanged plus reason."""
    lines = typed.select(*keep, *[f"raw_{c}" for c in SALES_COLUMNS], "reason")
    return rows_where(lines, lambda r: r["reason"].isNotNull()).select(
        *keep, *[F.col(f"raw_{c}").alias(c) for c in SALES_COLUMNS], "reason"
    )


def clean_sales(
    raw: DataFrame, on_error: str = "fail", keep: list[str] = LINE_KEY, quarantine_path: str | None = None
) -> DataFrame:
    """Clean and type raw lines, keeping the valid ones.

    ``on_error="fail"`` (the default) makes the first invalid line fail the
    job when the result is computed; the check is part of the row selection,
    so column pruning cannot drop it.  ``on_error="drop"`` keeps only valid
    lines; use ``quarantine_sales`` to see what was dropped.
    ``on_error="quarantine"`` writes the invalid lines with their reason to
    ``quarantine_path`` (replacing it) right away and returns the valid ones.
    """
    typed = typed_sales(raw, keep)
    if on_error == "drop":
        return valid_sales(typed, keep)
    if on_error == "quarantine":
        if not quarantine_path:
            raise ValueError("on_error='quarantine' needs a quarantine_path")
        invalid_sales(typed, keep).write.mode("overwrite").parquet(quarantine_path)
        return valid_sales(typed, keep)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail', 'drop' or 'quarantine', not {on_error!r}")

    def keep_or_fail(row: Column) -> Column:
        # The check is part of the row selection, so pruning cannot drop it.
        message = F.concat(F.lit(INVALID_LINE_MESSAGE + ": field "), row["reason"])
        return F.when(row["reason"].isNotNull(), F.raise_error(message)).otherwise(F.lit(True))

    lines = typed.select(*keep, *SALES_COLUMNS, "reason")
    return rows_where(lines, keep_or_fail).select(*keep, *SALES_COLUMNS)


def quarantine_sales(raw: DataFrame, keep: list[str] = LINE_KEY) -> DataFrame:
    """Invalid raw lines with the first failing field as ``reason``."""
    return invalid_sales(typed_sales(raw, keep), keep)
