"""JSON field accessors that distinguish missing keys from explicit nulls, and numbers from strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.numbers import is_numeric_text, parse_number


@dataclass(frozen=True)
class JsonFields:
    """Extracts fields from the named variant column by case-sensitive paths such as ``weather[0].main``.

    The predicates (``has``, ``is_...``) never return null. Defaults apply only to missing keys.
    """

    column: str

    def get(self, path: str, data_type: str = "variant") -> Column:
        """Extract the value as ``data_type``. Return null if it is missing or the cast fails."""
        return F.try_variant_get(self.column, f"$.{path}", data_type)

    def has(self, path: str) -> Column:
        """Check whether the key exists, even if its value is null."""
        return F.isnotnull(self.get(path))

    def lacks(self, path: str) -> Column:
        return F.isnull(self.get(path))

    def is_object(self, path: str) -> Column:
        # Only objects can be cast to a struct, and an empty struct avoids copying any fields.
        return F.isnotnull(self.get(path, "struct<>"))

    def is_number(self, path: str) -> Column:
        return is_json_number(self.get(path))

    def text(self, path: str, default: str | None = None) -> Column:
        return self._with_default(path, self.get(path, "string"), default)

    def number(self, path: str, default: float | None = None) -> Column:
        """Extract a number or numeric string as a double. Return null for any other value."""
        return self._with_default(path, parse_number(self.get(path, "string")), default)

    def _with_default(
        self, path: str, value: Column, default: str | float | None
    ) -> Column:
        return (
            value
            if default is None
            else F.coalesce(value, F.when(self.lacks(path), default))
        )


def is_json_number(variant: Column) -> Column:
    """Check whether a variant is a JSON number. Numeric strings serialize with quotes, so they do not match."""
    return F.coalesce(is_numeric_text(F.to_json(variant)), F.lit(False))
