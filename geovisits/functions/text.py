"""Tokenising text lines the way a JVM ``String.split(" ")`` does.

Lines split on the space character only. Leading and inner empty tokens are
kept and trailing empty tokens dropped, so an empty line is one empty token
and a line of spaces only has none. Tabs and other white space stay inside
tokens; case, punctuation and Unicode form are kept as they are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a longest run of letters, marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"


def space_tokens(line: Column) -> Column:
    """Array of the tokens of a line (see the module docstring for the rules)."""
    # rtrim removes trailing U+0020 only, which is exactly the set of
    # trailing empty tokens the JVM split drops.
    trimmed = F.rtrim(line)
    return (
        F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


@F.pandas_udf(StringType())
def composed_lower(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC and lower case, for which Spark has no function of its own."""
    return text.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def words(text: Column) -> Column:
    """The words of a text in order, in Unicode form NFC and lower case."""
    return F.regexp_extract_all(composed_lower(text), F.lit(WORD), F.lit(0))
