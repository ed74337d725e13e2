import pytest
from pyspark.sql import functions as F

from wordcast.functions.text import english_tokens, english_words, multilingual_tokens, multilingual_words, squish
from wordcast.operators.matching import with_context
from wordcast.sources.models import load_model

# Made-up texts for the cleaning tests.
CASES = [
    # text, English tokens, multilingual tokens
    ("Hello,   World! 123", ["hello", "world"], ["hello", "world"]),
    ("Don't stop", ["don", "t", "stop"], ["dont", "stop"]),
    ("Don’t stop", ["dont", "stop"], ["don", "t", "stop"]),
    ("well-known a-b-c", ["well-known", "a-bc"], ["wellknown", "abc"]),
    ("rock'n'roll", ["rock", "nroll"], ["rocknroll"]),
    ("see http://t.co/Ab1 now", ["see", "httptcoab", "now"], ["see", "now"]),
    ("Café Größe", ["caf", "gre"], ["café", "größe"]),
    ("Привет, мир", [], ["привет", "мир"]),
    ("end.Start", ["endstart"], ["endstart"]),
    ("covid-19 a_b $5", ["covid", "ab"], ["covid", "ab"]),
    ("42 !!!", [], []),
    ("", [], []),
    (None, [], []),
    ("tab\there nbsp", ["tab", "here", "nbsp"], ["tab", "here", "nbsp"]),
    ("x\x01-y", ["x\x01y"], ["x", "y"]),
]


@pytest.fixture(scope="module")
def tokens(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")
    rows = df.select("id", english_tokens("text").alias("en"), multilingual_tokens("text").alias("ml")).collect()
    return {r["id"]: (r["en"], r["ml"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_english_tokens(tokens, i):
    assert tokens[i][0] == CASES[i][1]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_multilingual_tokens(tokens, i):
    assert tokens[i][1] == CASES[i][2]


def test_squish_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("  She \t  WAS,  ",), ("　a b",)], "text string")
    got = [r[0] for r in df.select(squish("text")).collect()]
    assert got == ["She WAS,", "a b"]


def test_protection_marks_do_not_collide_with_control_characters(spark):
    # Made-up text with raw control characters next to protected marks.
    df = spark.createDataFrame([("a\x01b don't \x02-x",)], "text string")
    got = df.select(F.array_join(english_tokens("text"), "|")).first()[0]
    assert got == "a\x01b|don|t|\x02x"


def test_custom_cleaning_steps(spark):
    from wordcast.functions.text import collapse_whitespace, drop_digits, lower_case, tokens

    # Made-up text for the test.
    df = spark.createDataFrame([("R2D2 Says  Hi",), (None,)], "text string")
    got = [r[0] for r in df.select(tokens("text", (lower_case, drop_digits, collapse_whitespace), "[^ ]+")).collect()]
    assert got == [["rd", "says", "hi"], []]


def test_only_decimal_digits_are_word_characters(spark):
    row = spark.range(1).select(multilingual_tokens(F.lit("a½b cⅧd e٣f x_y")).alias("t")).first()
    assert row.t == ["a", "b", "c", "d", "ef", "xy"]


def test_a_leading_space_is_no_context(spark):
    model = spark.createDataFrame([(" was", 3), ("she was", 1)], "word string, frequency bigint")
    assert [r.context for r in with_context(load_model(model)).collect()] == ["she"]


def test_words_in_one_string_equal_the_tokens(spark):
    # Made-up texts of marks, digits, odd spaces and letters that the rules treat differently.
    texts = ["x http http://a'b'c'd a-b-c-d--e a'-b _a'b_", "é1a٣b\u00a0c½ İΣ 'n' -a- ,b.c", "a\x1cb\x0bc\td", " ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for tokens, words in ((english_tokens, english_words), (multilingual_tokens, multilingual_words)):
        for row in df.select(tokens("text").alias("tokens"), words("text").alias("words")).collect():
            assert [w for w in row.words.split(" ") if w] == row.tokens
