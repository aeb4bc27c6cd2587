"""Reporting periods (``YYYY-MM``) from file names, link titles and URLs.

Everything here builds plain Spark column expressions (regular expressions, maps and
higher-order array functions), so tagging a manifest of any size stays inside the JVM.

The rules, applied to lower-cased text, in order:

1. Collect every "month year" mention, the first "month-month year" range and every
   "year-MM" mention.  Sorted by position (then month) and de-duplicated, two or more
   mentions give the *last* one; the range runs from the first to the last.
2. A fiscal quarter ``qN-YY``/``qN-YYYY``/``qN-YYZZ``: Q1 April, Q2 July, Q3 October,
   Q4 January of the following year.
3. The first month name together with the first year, wherever each appears.
4. The first six-digit run read as ``YYYYMM``, else ``MMYYYY``.
5. A month name with the first two-digit number not followed by a digit, if 20-35.
6. The first ``year-MM`` (``-``, ``_`` or ``/``) with a valid month.
7. A lone year between separators means January.

URL path segments use rules 2-6 only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month names and abbreviations recognised in release names, with their month numbers.
MONTH_NUMBERS = {
    "january": "01", "jan": "01",
    "february": "02", "feb": "02",
    "march": "03", "mar": "03",
    "april": "04", "apr": "04",
    "may": "05",
    "june": "06", "jun": "06",
    "july": "07", "jul": "07",
    "august": "08", "aug": "08",
    "september": "09", "sep": "09", "sept": "09",
    "october": "10", "oct": "10",
    "november": "11", "nov": "11",
    "december": "12", "dec": "12",
}

# Full English month names, January first.
FULL_MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# A year as it appears in release names: 2010 to 2039.
YEAR = "(20[1-3][0-9])"

# First month of each fiscal quarter (the fiscal year starts in April).
FISCAL_QUARTER_MONTHS = {"1": "04", "2": "07", "3": "10", "4": "01"}


def month_pattern(whole_words: bool) -> str:
    """One capturing group matching a month name, longest alternatives first.

    With ``whole_words`` the name may not touch a letter on either side, so that
    ``summary`` does not read as March.
    """
    alternation = "|".join(sorted(MONTH_NUMBERS, key=len, reverse=True))
    if whole_words:
        return f"(?<!\\p{{L}})({alternation})(?!\\p{{L}})"
    return f"({alternation})"


def _month_number(name: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])
    return F.try_element_at(mapping, name)


def _valid_month(mm: Column) -> Column:
    return mm.rlike("^(0[1-9]|1[0-2])$")


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


_MENTION_TYPE = "array<struct<pos:int,mon:string,yr:string>>"


def _mention_parts(low: Column, whole_words: bool) -> Column:
    """Rule 1 raw matches, one regex pass per pattern and group, packed in a struct.

    ``split`` on the same pattern yields the text between matches, whose lengths give
    every match's position; the first range match is located with ``regexp_instr``.
    """
    month = month_pattern(whole_words)
    pat_a = f"(?U){month}\\s*[-_/]?\\s*{YEAR}"
    pat_b = f"(?U){month}[-–—/\\s]+{month}\\s+{YEAR}"
    pat_c = f"{YEAR}[-_/]([0-9]{{2}})"
    return F.struct(
        F.split(low, pat_a, -1).alias("a_gap"),
        F.regexp_extract_all(low, F.lit(pat_a), 0).alias("a_full"),
        F.regexp_extract_all(low, F.lit(pat_a), 1).alias("a_mon"),
        F.regexp_extract_all(low, F.lit(pat_a), 2).alias("a_yr"),
        F.regexp_instr(low, F.lit(pat_b)).alias("b_at"),
        F.regexp_extract(low, pat_b, 1).alias("b_m1"),
        F.regexp_extract(low, pat_b, 2).alias("b_m2"),
        F.regexp_extract(low, pat_b, 3).alias("b_yr"),
        F.split(low, pat_c, -1).alias("c_gap"),
        F.regexp_extract_all(low, F.lit(pat_c), 0).alias("c_full"),
        F.regexp_extract_all(low, F.lit(pat_c), 1).alias("c_yr"),
        F.regexp_extract_all(low, F.lit(pat_c), 2).alias("c_mm"),
    )


def _placed(gap: Column, full: Column, mon: Column, yr: Column, month_names: bool) -> Column:
    """Matches of one pattern as (pos, mon, yr), in one fold over the zipped arrays.

    ``gap`` holds the text before each match (and one trailing piece), so a match
    starts where the previous one ended plus the length of its gap.  Each regex array
    is referenced once, outside any lambda, so every pattern runs once per row.
    """
    zipped = F.arrays_zip(gap.alias("g"), full.alias("f"), mon.alias("m"), yr.alias("y"))
    init = F.struct(F.lit(0).alias("end"), F.array().cast(_MENTION_TYPE).alias("out"))

    def step(acc, x):
        pos = acc["end"] + F.length(x["g"])
        mon_value = _month_number(x["m"]) if month_names else x["m"]
        item = F.struct(pos.alias("pos"), mon_value.alias("mon"), x["y"].alias("yr"))
        return F.when(x["f"].isNull(), acc).otherwise(
            F.struct((pos + F.length(x["f"])).alias("end"),
                     F.concat(acc["out"], F.array(item)).alias("out")))

    return F.aggregate(zipped, init, step, lambda acc: acc["out"])


def _sorted_mentions(parts: Column) -> Column:
    """All rule 1 mentions as (pos, mon, yr), sorted by position then month."""
    a = _placed(parts["a_gap"], parts["a_full"], parts["a_mon"], parts["a_yr"], True)
    b_pos = parts["b_at"] - 1
    b = F.when(parts["b_m1"] != "", F.array(
        F.struct(b_pos.alias("pos"), _month_number(parts["b_m1"]).alias("mon"), parts["b_yr"].alias("yr")),
        F.struct((b_pos + 1).alias("pos"), _month_number(parts["b_m2"]).alias("mon"),
                 parts["b_yr"].alias("yr")),
    )).otherwise(F.array().cast(_MENTION_TYPE))
    c = F.filter(_placed(parts["c_gap"], parts["c_full"], parts["c_mm"], parts["c_yr"], False),
                 lambda x: _valid_month(x["mon"]))
    return F.array_sort(F.concat(a, b, c))


def _unique_mentions(ordered: Column) -> Column:
    """First occurrence of each (year, month), order kept (one fold, no re-reads)."""
    return F.aggregate(ordered, F.array().cast(_MENTION_TYPE), lambda acc, x: F.when(
        F.exists(acc, lambda y: (y["yr"] == x["yr"]) & (y["mon"] == x["mon"])), acc
    ).otherwise(F.concat(acc, F.array(x))))


def _fiscal_quarter(text: Column) -> Column:
    pat = "(?U)q([1-4])[-_\\s]?([0-9]{2,4})"
    q = F.regexp_extract(text, pat, 1)
    part = F.regexp_extract(text, pat, 2)
    year = (F.when((F.length(part) == 4) & ~part.startswith("20"), F.concat(F.lit("20"), F.substring(part, 1, 2)))
            .when(F.length(part) == 2, F.concat(F.lit("20"), part))
            .otherwise(part))
    year = F.when(q == "4", (year.try_cast("int") + 1).cast("string")).otherwise(year)
    month = F.create_map(*[F.lit(x) for kv in FISCAL_QUARTER_MONTHS.items() for x in kv])[q]
    return F.when(q != "", F.concat(year, F.lit("-"), month))


def single_date(text: Column, whole_words: bool) -> Column:
    """Rules 2-6 on lower-cased text; NULL when none applies."""
    month_name = _nonempty(F.regexp_extract(text, month_pattern(whole_words), 1))
    month = _month_number(month_name)
    year = _nonempty(F.regexp_extract(text, YEAR, 1))
    rule3 = F.when(month.isNotNull() & year.isNotNull(), F.concat(year, F.lit("-"), month))

    six = F.regexp_extract(text, "([0-9]{6})", 1)
    rule4 = (F.when((six != "") & F.substring(six, 1, 2).eqNullSafe("20") & _valid_month(F.substring(six, 5, 2)),
                    F.concat(F.substring(six, 1, 4), F.lit("-"), F.substring(six, 5, 2)))
             .when((six != "") & (F.substring(six, 3, 2) == "20") & _valid_month(F.substring(six, 1, 2)),
                   F.concat(F.substring(six, 3, 4), F.lit("-"), F.substring(six, 1, 2))))

    two = _nonempty(F.regexp_extract(text, "([0-9]{2})(?![0-9])", 1)).try_cast("int")
    rule5 = F.when(month.isNotNull() & two.between(20, 35),
                   F.concat(F.lit("20"), two.cast("string"), F.lit("-"), month))

    iso_y = F.regexp_extract(text, f"{YEAR}[-_/]([0-9]{{2}})", 1)
    iso_m = F.regexp_extract(text, f"{YEAR}[-_/]([0-9]{{2}})", 2)
    rule6 = F.when((iso_y != "") & _valid_month(iso_m), F.concat(iso_y, F.lit("-"), iso_m))

    return F.coalesce(_fiscal_quarter(text), rule3, rule4, rule5, rule6)


def _ym(m: Column) -> Column:
    return F.concat(m["yr"], F.lit("-"), m["mon"])


def _stage_mentions(df: DataFrame, text: str, tmp: str, whole_words: bool) -> DataFrame:
    """Add ``<tmp>_low`` and ``<tmp>_u`` (unique rule 1 mentions), one step each so the
    optimizer keeps every regex pass single."""
    return (df.withColumn(f"{tmp}_low", F.lower(F.col(text)))
            .withColumn(f"{tmp}_parts", _mention_parts(F.col(f"{tmp}_low"), whole_words))
            .withColumn(f"{tmp}_sorted", _sorted_mentions(F.col(f"{tmp}_parts")))
            .withColumn(f"{tmp}_u", _unique_mentions(F.col(f"{tmp}_sorted"))))


def _period_from_stage(text: Column, low: Column, uniq: Column, whole_words: bool) -> Column:
    rule1 = F.when(F.size(uniq) >= 2, _ym(F.try_element_at(uniq, F.lit(-1))))
    lone_year = _nonempty(F.regexp_extract(text, f"(?U)(?:^|[\\s_-]){YEAR}(?:[\\s_-]|$)", 1))
    rule7 = F.when(lone_year.isNotNull(), F.concat(lone_year, F.lit("-01")))
    return F.when(text.isNotNull() & (text != ""),
                  F.coalesce(rule1, single_date(low, whole_words), rule7))


def with_period(df: DataFrame, text: str, out: str, whole_words: bool = True) -> DataFrame:
    """Add ``out``: the reporting month ``YYYY-MM`` named by column ``text``, or NULL."""
    tmp = f"__p_{out}"
    staged = _stage_mentions(df, text, tmp, whole_words)
    return (staged.withColumn(out, _period_from_stage(F.col(text), F.col(f"{tmp}_low"),
                                                      F.col(f"{tmp}_u"), whole_words))
            .drop(f"{tmp}_low", f"{tmp}_parts", f"{tmp}_sorted", f"{tmp}_u"))


def with_period_range(df: DataFrame, text: str, start: str, end: str,
                      whole_words: bool = True) -> DataFrame:
    """Add ``start`` and ``end``: the first and last month a text covers.

    With two or more mentions under rule 1 they are its first and last; otherwise both
    equal the text's single period.
    """
    tmp = f"__r_{start}"
    staged = _stage_mentions(df, text, tmp, whole_words)
    uniq = F.col(f"{tmp}_u")
    staged = staged.withColumn(f"{tmp}_single", _period_from_stage(
        F.col(text), F.col(f"{tmp}_low"), uniq, whole_words))
    many = F.size(uniq) >= 2
    return (staged
            .withColumn(start, F.when(many, _ym(F.try_element_at(uniq, F.lit(1))))
                        .otherwise(F.col(f"{tmp}_single")))
            .withColumn(end, F.when(many, _ym(F.try_element_at(uniq, F.lit(-1))))
                        .otherwise(F.col(f"{tmp}_single")))
            .drop(f"{tmp}_low", f"{tmp}_parts", f"{tmp}_sorted", f"{tmp}_u", f"{tmp}_single"))


def url_path(url: Column) -> Column:
    """The path of an absolute or host-relative URL: after the host, before ``?`` or ``#``."""
    no_frag = F.regexp_replace(url, "[?#].*$", "")
    return F.regexp_replace(no_frag, "^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "")


def url_period(url: Column, whole_words: bool = True, min_year: int = 2010,
                  max_year: int = 2035) -> Column:
    """Period of the first dated path segment of a URL (rules 2-6 on each segment)."""
    segments = F.filter(F.split(url_path(url), "/"), lambda s: s != "")
    dated = F.filter(F.transform(segments, lambda s: single_date(F.lower(s), whole_words)),
                     lambda p: p.isNotNull()
                     & F.substring(p, 1, 4).try_cast("int").between(min_year, max_year))
    return F.when(url.isNotNull(), F.try_element_at(dated, F.lit(1)))
