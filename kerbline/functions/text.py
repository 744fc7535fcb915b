"""Trimming and case folding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate, trim

# Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return btrim(text, lit(WHITESPACE))


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor ``''``. Whitespace-only text is non-empty."""
    return text.isNotNull() & (text != "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def place_key(name: Column) -> Column:
    """Trim and lowercase a city or street name, since padding and case vary by provider."""
    return ascii_lower(trim(name))
