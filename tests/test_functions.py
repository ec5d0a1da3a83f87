import random
import unicodedata
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from recallhouse.functions import text, units
from tests.samples import create_df


def apply_function(spark, function, values, data_type="string"):
    df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


CLEAN_TEXT_CASES = {
    "<b>Ciao</b>, mondo!": "ciao mondo",
    "Żółć [sound:a.mp3]": "żółć ",
    "o cão (m.)": "o cão ",
    "L'acqua": "l'acqua",
    "guarda-chuva - x": "guarda-chuva - x",
    "3.14": ".",
    "a...b": "ab",
    "uno<br>due": "unodue",
    "a&NBSP;b": "a b",
    "a &amp; b": "a amp b",
    "(a (b) c) d": " c d",
    "a[x\ny]b": "ab",
    "a[x\ry]b": "ab",
    "cafe\u0301": "cafe",
    "m² x_1": "m² x_",
    "(a[b)c]d": "ad",
    "𠮷'𠮷 a🌱b 🌱": "𠮷'𠮷 a🌱b ",
    "BİLGİ": "bi\u0307lgi",
    "ΟΔΟΣ İki": "οδος i\u0307ki",
    None: None,
}

CASES = [
    (text.clean_text, "string", CLEAN_TEXT_CASES),
    (
        text.strip_html_tags,
        "string",
        {"<B>A</B><i\n>b<i\r>": "A<i\n>b", "a < b": "a < b"},
    ),
    (text.split_fields, "string", {"a\x1f\x1f": ["a", "", ""], "": [""], None: None}),
    (text.word_count, "string", {" a\u00a0b\tc  ": 3, "": 0, "a\u200bb": 1}),
    (
        text.has_enough_text,
        "string",
        {"a b": True, " 𠮷\x85": False, "ab": True, "": False},
    ),
    (text.as_term, "string", {"\u2003o \t cão\x1e": "o cão"}),
    (
        units.interval_seconds,
        "int",
        {-600: 600, 0: 0, 24856: 2147558400, -(2**31): 2**31},
    ),
    (units.steps_left, "int", {2: 2, 1000: 0, 2003: 3, -1: 999, None: None}),
    (units.millis_to_seconds, "int", {1: Decimal("0.001"), -1234: Decimal("-1.234")}),
    (units.utc_date, "bigint", {-1: date(1969, 12, 31), 86_399_999: date(1970, 1, 1)}),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_known_values(spark, case):
    function, data_type, expected = case
    assert apply_function(spark, function, expected, data_type) == expected


def test_clean_text_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    expected = {**CLEAN_TEXT_CASES, "ISTO É": "isto é"}
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert apply_function(spark, text.clean_text, expected) == expected
    finally:
        locale.setDefault(original_locale)


def reference_clean_text(value):
    value = value.lower().replace("\n", " ").replace("&nbsp;", " ")
    for open_bracket, close_bracket in ("[]", "()", "<>"):
        while (
            open_bracket in value and close_bracket in value.partition(open_bracket)[2]
        ):
            prefix, _, rest = value.partition(open_bracket)
            value = prefix + rest.partition(close_bracket)[2]

    def is_word_char(char):
        return char == "_" or unicodedata.category(char)[0] in "LN"

    return "".join(
        char
        for left, char, right in zip(" " + value, value, value[1:] + " ")
        if not char.isdecimal()
        and (
            is_word_char(char)
            or char.isspace()
            or char == "-"
            or is_word_char(left)
            and is_word_char(right)
        )
    )


def generate_random_texts(count):
    # Synthetic, deliberately malformed text.
    fragments = [
        *"aZżΣσİß𠮷🌱²٣7_-'.[]()<> \t\n\r\x1c\x85\xa0\u0301\u200b\u2028\0",
        "&nbsp;",
    ]
    rng = random.Random(0)
    return {"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)}


def test_clean_text_matches_reference_implementation(spark):
    texts = generate_random_texts(20_000)
    assert apply_function(spark, text.clean_text, texts) == {
        t: reference_clean_text(t) for t in texts
    }


def test_character_grams_returns_all_1_to_3_grams_of_padded_text(spark):
    for value, ngrams in apply_function(
        spark, text.character_grams, generate_random_texts(500)
    ).items():
        padded = f" {value} "
        expected = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]
        assert Counter(ngrams) == Counter(expected)


def test_clean_text_handles_long_input_with_unclosed_brackets(spark):
    long_text = "[(<ab " * 200_000
    assert (
        apply_function(spark, text.clean_text, [long_text])[long_text]
        == "ab " * 200_000
    )
