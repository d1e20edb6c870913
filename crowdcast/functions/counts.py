"""Integer parsing of count cells such as ``15,420``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_count(text: Column, strict: bool = False) -> Column:
    """Remove thousands commas and read the text as a base-10 integer.

    Lenient (default): text that is NULL or not an integer gives NULL.
    Strict: such text fails the job, naming the offending text.
    """
    value = F.replace(text, F.lit(","), F.lit("")).try_cast("int")
    if not strict:
        return value
    bad = F.raise_error(F.concat(F.lit("not a count: "), F.coalesce(text, F.lit("<null>"))))
    return F.when(value.isNull(), bad).otherwise(value)


def is_count(text: Column) -> Column:
    """True when ``parse_count`` gives a value for the text."""
    return parse_count(text).isNotNull()
