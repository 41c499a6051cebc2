"""Tokenising text lines on single spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Split a line at every U+0020 space, like Java's ``String.split(" ")``.

    Empty tokens inside the line are kept, empty tokens at the end are
    dropped, an empty line gives one empty token and an all-space line gives
    none.  Tabs and no-break spaces stay inside tokens; case, punctuation and
    Unicode form are untouched.  ``rtrim`` removes only U+0020.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
