"""Token and character splitting as JVM column expressions.

Line splitting follows the rule of Java's ``String.split``: trailing empty
tokens are dropped and all others kept. So ``" a  b "`` split on a space gives
``["", "a", "", "b"]``, an empty line gives one empty token ``[""]``, and a line
made only of delimiters gives no tokens. Spark's ``split`` keeps trailing empty
tokens, so the trailing delimiters are removed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single space character: tabs and other white space stay inside tokens.
SPACE = " "
# Any run of characters other than ASCII letters, digits and underscore, so
# accented and CJK letters also separate tokens.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def split_tokens(line: Column, delimiter: str = SPACE) -> Column:
    """``ARRAY<STRING>`` of the tokens of ``line`` split on ``delimiter``: one character, a class, or a run of one."""
    # From the back, trailing delimiters come first, so one look finds them in any line.
    trimmed = F.reverse(F.regexp_replace(F.reverse(line), f"^(?:{delimiter})+", ""))
    return (F.when(line.isNull(), F.lit(None))
            .when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, delimiter, -1)))


def code_points(text: Column) -> Column:
    """``ARRAY<STRING>``: one element per Unicode code point; empty for null or ''."""
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")) \
        .otherwise(F.split(text, "", -1))
