"""Period tagging of release names in the styles that publishers use."""

from __future__ import annotations

from pyspark.sql import functions as F

from statwright.functions.periods import url_period, with_period, with_period_range

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]

# File names in the styles of the landing tables: every month spelled out, cut short and in
# digits, then fiscal quarters, ranges, lone years and names without a date.
PERIOD_CASES = [
    *[(f"referrals_monthly {name.title()} 2023.csv", f"2023-{n:02}") for n, name in enumerate(MONTHS, 1)],
    *[(f"beds-{name[:3]}22.xlsx", f"2022-{n:02}") for n, name in enumerate(MONTHS, 1)],
    *[(f"waits_2021_{n:02}.csv", f"2021-{n:02}") for n in range(1, 13)],
    *[(f"stays-q{q}-2223.zip", p) for q, p in enumerate(["2022-04", "2022-07", "2022-10", "2023-01"], 1)],
    ("visits April 2020 - June 2023", "2023-06"), ("visits Feb-May 2024", "2024-05"),
    ("visits 2022", "2022-01"), ("list of sites", None), ("", None),
]

RANGE_CASES = [
    ("visits April 2020 - June 2023", "2020-04", "2023-06"), ("beds 2021-07", "2021-07", "2021-07"),
    ("visits 2022", "2022-01", "2022-01"), ("list of sites", None, None), ("", None, None),
]


def test_periods_loose_match_release_names(spark):
    df = spark.createDataFrame(PERIOD_CASES, "text string, expected string")
    got = with_period(df, "text", "period", whole_words=False).collect()
    bad = [(r.text, r.expected, r.period) for r in got if r.period != r.expected]
    assert not bad, bad


def test_periods_whole_words_match_release_names(spark):
    df = spark.createDataFrame(PERIOD_CASES, "text string, expected string")
    got = with_period(df, "text", "period", whole_words=True).collect()
    bad = [(r.text, r.expected, r.period) for r in got if r.period != r.expected]
    assert not bad, bad


def test_month_inside_a_word_only_counts_in_loose_mode(spark):
    df = spark.createDataFrame([("adhd_summary_nov25.xlsx",), ("mayor_report_2024.csv",)], "text string")
    loose = {r.text: r.p for r in with_period(df, "text", "p", whole_words=False).collect()}
    whole = {r.text: r.p for r in with_period(df, "text", "p", whole_words=True).collect()}
    assert loose["adhd_summary_nov25.xlsx"] == "2025-03"
    assert whole["adhd_summary_nov25.xlsx"] == "2025-11"
    assert loose["mayor_report_2024.csv"] == "2024-05"
    assert whole["mayor_report_2024.csv"] is None  # a lone year needs a separator after it


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert with_period(df, "text", "p").collect()[0].p is None


def test_ranges_match_release_names(spark):
    df = spark.createDataFrame(RANGE_CASES, "text string, s string, e string")
    got = with_period_range(df, "text", "ps", "pe", whole_words=False).collect()
    bad = [(r.text, r.s, r.e, r.ps, r.pe) for r in got if (r.ps, r.pe) != (r.s, r.e)]
    assert not bad, bad


def test_url_period_takes_first_dated_segment(spark):
    rows = [
        ("https://h.example/pub/for-january-2026/file.xlsx", "2026-01"),
        ("https://h.example/media/0ac826e4/x-2026_01.xlsx", "2026-01"),
        ("https://h.example/pub/2024-11?x=2025-01#2023-01", "2024-11"),
        ("/pub/q4-2425/data.csv", "2025-01"),
        ("https://h.example/pub/2009-05/a/2024-02", "2024-02"),
        ("https://h.example/about/", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "u string, expected string")
    got = df.select("u", "expected", url_period(F.col("u")).alias("p")).collect()
    bad = [(r.u, r.expected, r.p) for r in got if r.p != r.expected]
    assert not bad, bad
