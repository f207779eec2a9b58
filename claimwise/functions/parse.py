"""Column expressions that turn delivered text into typed values without throwing.

Spark 4 runs with ANSI mode on, where a bad cast or date fails the job. Every
parser here guards with a pattern and uses the ``try_`` forms, so bad input
becomes NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Values with white space around them. The value is the first group, so one search both checks and trims.
SPACED_ISO_DATE = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*\z"
SPACED_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
SPACED_INTEGER = r"^\s*([+-]?[0-9]+)\s*\z"
WHITE_SPACE = " \t\n\x0b\f\r"
# FHIR partial dates: yyyy, yyyy-MM or yyyy-MM-dd, optionally followed by a time part.
FHIR_DATE_PATTERN = r"^([0-9]{4})(-([0-9]{2})(-([0-9]{2}))?)?([T ].*)?$"

MONEY = "decimal(18,2)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim all leading and trailing white space (tabs and newlines too, not only spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    return col_of(c).isNull() | (F.ltrim(col_of(c), F.lit(WHITE_SPACE)) == "")


def strict_iso_date(c: Column | str) -> Column:
    """A date only when the trimmed text is exactly yyyy-MM-dd and names a real day; else NULL."""
    return F.coalesce(F.regexp_extract(col_of(c), SPACED_ISO_DATE, 1), F.lit("")).try_cast("date")


def only_digits(columns: Sequence[str]) -> Column:
    """Whether all of ``columns`` hold nothing but digits and points, found in one search over them together."""
    return F.concat_ws("|", *columns).rlike(r"^[0-9.|]*+\z")


def plain_decimal(c: Column | str, dtype: str = "decimal(38,10)", digits: Column | None = None) -> Column:
    """Parse trimmed text as a plain decimal ('12.5', '-3', '.5'); '$1', '1,000', 'N/A', '1e3' give NULL.

    Where ``digits`` (see ``only_digits``) is true, the text is cast as it is: without
    signs, exponents and white space the cast takes the same values as the pattern.
    """
    found = F.regexp_extract(col_of(c), SPACED_DECIMAL, 1)
    return (found if digits is None else F.when(digits, col_of(c)).otherwise(found)).try_cast(dtype)


def needs_repair(c: Column | str) -> Column:
    """Whether claim money is NULL, negative or not a plain decimal."""
    v = plain_decimal(c).try_cast(MONEY)
    return v.isNull() | (v < 0)


def repaired_amount(c: Column | str, digits: Column | None = None) -> Column:
    """Claim money: plain decimal text rounded to cents; unparseable, NULL or negative gives 0.

    ``greatest`` skips NULL, so the text is parsed once.
    """
    return F.greatest(plain_decimal(c, digits=digits).try_cast(MONEY), F.lit(0).cast(MONEY))


def repaired_count(c: Column | str, digits: Column | None = None) -> Column:
    """Non-negative whole count from decimal text; unparseable, NULL or negative gives 0."""
    return F.greatest(plain_decimal(c, digits=digits), F.lit(0).cast("decimal(38,10)")).try_cast("bigint")


def integer_text(c: Column | str) -> Column:
    return F.regexp_extract(col_of(c), SPACED_INTEGER, 1).try_cast("bigint")


def clipped_flag(c: Column | str) -> Column:
    """0/1 flag from integer text: not an integer gives 0, then clipped to 0..1."""
    v = F.coalesce(integer_text(c), F.lit(0))
    clipped = F.least(F.greatest(v, F.lit(0)), F.lit(1)).cast("int")
    return F.when(col_of(c) == "0", F.lit(0)).when(col_of(c) == "1", F.lit(1)).otherwise(clipped)


def fhir_date(c: Column | str) -> Column:
    """FHIR date rule: yyyy, yyyy-MM or yyyy-MM-dd (then end, 'T' or space) with missing parts 01."""
    s = col_of(c)
    year = F.regexp_extract(s, FHIR_DATE_PATTERN, 1)
    month = F.regexp_extract(s, FHIR_DATE_PATTERN, 3)
    day = F.regexp_extract(s, FHIR_DATE_PATTERN, 5)
    text = F.concat_ws(
        "-",
        year,
        F.when(month == "", F.lit("01")).otherwise(month),
        F.when(day == "", F.lit("01")).otherwise(day),
    )
    return F.when(s.rlike(FHIR_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def iso_prefix_date(c: Column | str) -> Column:
    """Date from the first 10 characters when they form a valid yyyy-MM-dd; shorter text gives NULL."""
    s = col_of(c)
    head = F.substring(s, 1, 10)
    return F.when(
        (F.length(s) >= 10) & head.rlike(ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd")
    )


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def div_or_zero(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0 or NULL."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def money_total(c: Column | str) -> Column:
    """Exact decimal sum of a money column, returned as double."""
    return F.sum(col_of(c)).cast("double")


def double_total_or_zero(c: Column | str) -> Column:
    """Sum of a double column, 0 when every input is NULL."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))


def with_scalar(df, name: str, one_row) -> "DataFrame":
    """Attach the value of a one-row, one-column DataFrame to every row as column ``name``.

    The value is a scalar subquery that Spark runs once and inlines. Attaching it
    once and reading its fields by column keeps one subquery in the plan
    instead of one per reference.
    """
    return df.withColumn(name, one_row.scalar())


def month_text(c: Column | str) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")
