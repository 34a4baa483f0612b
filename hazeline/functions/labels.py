"""String helpers for dashboard display names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_first(text: Column, substring: str) -> Column:
    """Remove the first occurrence of ``substring`` anywhere in the string."""
    return F.array_join(F.split(text, re.escape(substring), 2), "")


def fill_null_or_empty(text: Column, placeholder: str) -> Column:
    """Replace nulls and empty strings with ``placeholder``."""
    return F.when(text != "", text).otherwise(placeholder)
