"""Recurring lines with variable fields and wrapped passages; all texts are made up for the tests."""

import pytest

from statwright.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string"


def _texts(spark, lines):
    rows = [(i, f"{line}\nown{'x' * i if i < 9 else ''}") for i, line in enumerate(lines)]
    got = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.doc_id: r.text for r in got}


def _kept(spark, lines):
    return sorted(i for i, text in _texts(spark, lines).items() if text.startswith(lines[i]))


NAMES = ["Anna", "Bob", "Carl", "Dora", "Emil", "Fay", "Gus", "Hal", "Ida", "Jo", "Kim", "Lou", "Mia", "Ned"]


def test_a_name_is_a_field(spark):
    assert _kept(spark, [f"Posted by {name} in News" for name in NAMES]) == [0]


def test_a_name_in_first_place_is_a_field(spark):
    assert _kept(spark, [f"{name} shared this page with all readers" for name in NAMES]) == [0]


@pytest.mark.parametrize("documents", [100, 5000])
def test_fields_whose_values_recur_stay_fields(spark, documents):
    def word(i):
        return "".join(chr(97 + int(digit)) for digit in str(i))
    lines = [f"Posted by N{word(i % 71)} in S{word(i // 71 * 7 % 73 + i % 73)}" for i in range(documents)]
    assert _kept(spark, lines) == [0]


def test_different_sentences_stay(spark):
    words = "ant bee cat dog elk fox gnu hen ibex jay kite lark mole newt owl pig".split()
    lines = [" ".join(words[(i * step + step) % 16] for step in range(1, 12)) for i in range(16)]
    assert _kept(spark, lines) == list(range(16))


def test_a_wrapped_passage_recurs_as_a_whole(spark):
    passage = "the tenant shall keep the garden\nin good order and mow it\n\nat least once in every month\nfrom early spring to late autumn"
    got = _texts(spark, [passage, "single words here", passage])
    assert got[0].startswith(passage)
    assert "tenant" not in got[2] and "month" not in got[2] and got[2].endswith("ownxx")
    short = "the tenant shall keep the garden"
    assert _kept(spark, [short, "single words here", short]) == [0, 1, 2]
