"""Label normalisation against an independent Python reading, on generated labels."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from civicpulse.functions import normalize_label

WHITE = regex.compile(r"\p{White_Space}+")
LETTERS_OR_NOT = regex.compile(r"\p{L}+|\P{L}+")
ALPHABET = "abcxyzABCXYZ019 -/&'.()\t ÁÉÍÑÓÚáéíñóúü"


def python_normalize(text):
    if text is None:
        return "None"
    text = WHITE.sub(" ", text).strip(" ")
    return "".join(p[0].upper() + p[1:].lower() if p[0].isalpha() else p
                   for p in LETTERS_OR_NOT.findall(text))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)),
                min_size=1, max_size=40))
def test_normalize_label_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(normalize_label("x")).collect()]
    assert got == [python_normalize(v) for v in values]
