"""Title tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, collate, lower, split


def tokens(text: Column) -> Column:
    """Lowercase ``text`` and split it on each space. Null input returns an empty array.

    Empty tokens and punctuation are preserved, so joining the tokens restores the lowercased text.
    """
    # Without a collation, Spark lowercases non-ASCII text using the executor's locale.
    lower_case = lower(collate(text, "UNICODE")).cast("string")
    return coalesce(split(lower_case, " "), array())
