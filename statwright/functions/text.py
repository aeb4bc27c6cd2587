"""Text cleaning expressions: identifiers, markers, CSV fields and blank lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOM = "\ufeff"

# Disclosure-control and missing-value markers used in published tables.
SUPPRESSION_MARKERS = [":", "..", ".", "-", "*", "c", "z", "x", "[c]", "[z]", "[x]", "n/a", "na"]

# Longest identifier the catalog accepts.
MAX_IDENTIFIER = 63


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def safe_identifier(raw: Column) -> Column:
    """General identifier for a header or name.

    Lower-case; whitespace and ``- . / \\ ( )`` runs become ``_``; other characters
    outside ``a-z0-9_`` are deleted; ``_`` runs collapse and are stripped at both ends;
    a leading digit gets ``c_``; cut to 63 characters; empty becomes ``unnamed``.
    """
    s = F.lower(F.regexp_replace(raw, BOM, ""))
    s = F.regexp_replace(s, "(?U)[\\s\\-./\\\\()]+", "_")
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    # Each step uses the one before once: a step used twice would double all work below it.
    s = F.regexp_replace(s, "^(?=[0-9])", "c_")
    s = F.regexp_replace(F.substring(s, 1, MAX_IDENTIFIER), "_+$", "")
    return F.coalesce(F.regexp_replace(s, "^$", "unnamed"), F.lit("unnamed"))


def is_marker(value: Column, markers: list[str] | None = None) -> Column:
    """True when a value, trimmed and lower-cased, is a suppression marker."""
    return F.lower(F.trim(value)).isin(markers or SUPPRESSION_MARKERS)


def null_if_marker(value: Column, markers: list[str] | None = None) -> Column:
    return F.when(value.isNull() | is_marker(value, markers), F.lit(None)).otherwise(value)


def clean_header(raw: Column) -> Column:
    """Header field trimmed, lower-cased and without a byte-order mark."""
    return F.lower(F.trim(strip_bom(raw)))


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def is_blank_line(line: Column) -> Column:
    return strip_cr(line).rlike("^\\s*$")


def is_blank_or_commas(line: Column) -> Column:
    """Blank lines and lines holding nothing but commas."""
    return strip_cr(line).rlike("^[\\s,]*$")


# One CSV field: a quoted run (doubled quotes inside) with anything up to the next comma,
# or an unquoted run.  Fields start at the beginning of the line or after a comma.  The
# possessive runs need no stack, so a field may be of any length.
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = f'(?<=^|,)(?:"{_QUOTED_TEXT}"[^,]*|[^,]*)'


def split_csv_line(line: Column) -> Column:
    """array<string> of the fields of one CSV line.

    Commas inside double quotes do not split; enclosing quotes are removed and a
    doubled quote inside quotes is one quote.  A trailing carriage return is dropped.
    """
    raw = F.regexp_extract_all(strip_cr(line), F.lit(_CSV_FIELD), 0)
    # Most lines hold no quote, and most fields of the others do not start with one.
    fields = F.transform(raw, lambda f: F.when(f.startswith('"'), unquote_field(f)).otherwise(f))
    return F.when(line.contains('"'), fields).otherwise(F.split(strip_cr(line), ",", -1))


def unquote_field(field: Column) -> Column:
    parts = f'^"({_QUOTED_TEXT})"(.*)$'
    quoted = field.rlike(f'^"{_QUOTED_TEXT}"')
    inner, tail = F.regexp_extract(field, parts, 1), F.regexp_extract(field, parts, 2)
    return F.when(quoted, F.concat(F.regexp_replace(inner, '""', '"'), tail)).otherwise(field)


def is_plain_integer(value: Column) -> Column:
    return value.rlike("^[+-]?[0-9]+$")


def is_plain_number(value: Column) -> Column:
    """Optional sign, digits and at most one decimal point."""
    return value.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$")


def unique_names(rows: DataFrame, keys: list[str], name: str, order: str) -> DataFrame:
    """``rows`` with ``name`` made unique within ``keys``: later repeats get ``_1``, ``_2``, ...

    A numbered name may meet one that was there before (``rate``, ``rate``, ``rate_1``); the
    numbered one then gets a further number, and at last its ``order`` value.
    """
    changed = "__numbered"
    rows = rows.withColumn(changed, F.lit(0))
    for last in (False, False, True):
        place = F.row_number().over(Window.partitionBy(*keys, name).orderBy(changed, order)) - 1
        number = F.concat(F.lit("_"), F.col(order if last else "__k").cast("string"))
        longer = F.concat(F.substring(name, F.lit(1), MAX_IDENTIFIER - F.length(number)), number)
        rows = (rows.withColumn("__k", place)
                .withColumn(name, F.when(F.col("__k") == 0, F.col(name)).otherwise(longer))
                .withColumn(changed, F.greatest(changed, F.sign("__k").cast("int"))).drop("__k"))
    return rows.drop(changed)
