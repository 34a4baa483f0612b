"""Column expression helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """Return all matches of ``WORD_PATTERN``. Splitting on a literal character is faster than regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fingerprint(*values: Column) -> Column:
    """Return a 128-bit hash of the values, wide enough that collisions are negligible at any practical row count."""
    # Spark's hash functions skip nulls, so (null, x) and (x, null) would collide without null flags.
    hash_inputs = [part for value in values for part in (F.isnull(value), value)]
    return F.struct(
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
    )


def deterministic_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)
