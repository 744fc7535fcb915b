"""Normalize free-text weather station conditions into the labels used by the summaries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from kerbline.functions.text import is_non_empty, strip_whitespace

# Intensity modifiers, in the order they are removed.
INTENSITY_WORDS = ("Light", "Heavy")

# Alternative spellings of the "Thunderstorm" label.
THUNDERSTORM_SYNONYMS = ("T-Storm", "Thunderstorms", "Thunder")

# Labels for normal or unknown weather, excluded from reports. "N" is the normalized form of "N/A".
BENIGN_WEATHER_LABELS = (
    "Clear",
    "Cloudy",
    "Fair",
    "N",
    "Overcast",
    "Mostly Cloudy",
    "Partly Cloudy",
    "Scattered Clouds",
)


def split_conjunction(text: Column) -> Column:
    """Split on ``' and '`` if present, otherwise on ``' with '``."""
    return when(text.contains(" and "), split(text, " and ")).otherwise(
        split(text, " with ")
    )


def remove_intensity(text: Column) -> Column:
    """Remove all occurrences of the intensity modifiers, even inside other words."""
    for word in INTENSITY_WORDS:
        text = replace(text, lit(word))
    return text


def before_slash(text: Column) -> Column:
    """Return the text before the first ``/``, dropping suffixes such as ``/ Windy``."""
    return substring_index(text, "/", 1)


def map_synonyms(label: Column) -> Column:
    """Map thunderstorm synonyms to the canonical label. Only exact matches are replaced."""
    return when(label.isin(*THUNDERSTORM_SYNONYMS), "Thunderstorm").otherwise(label)


def normalize_condition(piece: Column) -> Column:
    """Normalize a single weather condition to its label."""
    return map_synonyms(strip_whitespace(before_slash(remove_intensity(piece))))


def weather_labels(text: Column) -> Column:
    """Return all labels in order, including duplicates, or an empty array for null or ``''``."""
    labels = transform(split_conjunction(text), normalize_condition)
    return when(is_non_empty(text), labels).otherwise(array())


def first_label(text: Column) -> Column:
    """Return the first label, or null if the text is null or ``''``."""
    return when(is_non_empty(text), normalize_condition(split_conjunction(text)[0]))
