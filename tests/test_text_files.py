import pytest

from tessera.functions.text import space_words


@pytest.mark.parametrize("line, expected", [
    ("", [""]), (" ", []), ("   ", []), (" x", ["", "x"]), ("x  y", ["x", "", "y"]),
    ("x  ", ["x"]), ("a\tb c", ["a\tb", "c"]), ("Word, word.", ["Word,", "word."]),
])
def test_space_words_follow_java_split(spark, line, expected):
    got = spark.createDataFrame([(line,)], "value string").select(space_words("value")).first()[0]
    assert got == expected


def test_space_words_null_line(spark):
    assert spark.createDataFrame([(None,)], "value string").select(space_words("value")).first()[0] is None
