import pytest

from geovisits.functions.text import space_tokens
from geovisits.operators import text
from geovisits.plans.text import count_words_in_files


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a  b ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb c", ["a\tb", "c"]),
        ("Привет, мир.", ["Привет,", "мир."]),
    ],
)
def test_tokens_split_on_spaces_only(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(space_tokens(df.line).alias("t")).first().t == tokens


def test_word_count_sums_to_token_count(spark):
    lines = ["a  b ", " a", "", "   ", "A a, a"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.word: r.n for r in text.word_count(df).collect()}
    assert got == {"a": 3, "": 3, "b": 1, "A": 1, "a,": 1}


def test_counts_round_trip_through_text_files(spark, out_dir):
    # The lines are made up for the test; one word carries a comma.
    lines = ["x, y", "x", "(z,1)"]
    src = f"{out_dir}/in"
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(src)
    got = {r.word: r.n for r in count_words_in_files(spark, src, f"{out_dir}/out").collect()}
    assert got == {"x,": 1, "y": 1, "x": 1, "(z,1)": 1}
    with pytest.raises(Exception):
        count_words_in_files(spark, src, f"{out_dir}/out")


def test_counts_with_line_breaks_inside_words_read_back(spark):
    # Carriage returns and Unicode line ends don't separate words.
    rows = [("one two\r", ), ("one\u2028three a\u0085b two\r", ), ("(x,1) ,", )]
    counts = text.word_count(spark.createDataFrame(rows, "line string"))
    assert sorted(text.parse_counts(text.format_counts(counts)).collect()) == sorted(counts.collect())
