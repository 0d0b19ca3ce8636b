"""Clean text before it is written to tables and files."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextProfile:
    """Text cleaning rules for a loader: characters to remove, then a maximum length in code points."""

    removed: str = ""
    max_length: int | None = None


PASSTHROUGH = TextProfile()

# The lossy profiles that existing warehouse tables were loaded with.
STRICT = TextProfile("'%:")
STRICT_300 = TextProfile("'%:", 300)
QUOTE = TextProfile("'")
QUOTE_300 = TextProfile("'", 300)
LOSSY_PROFILES = {
    "strict": STRICT,
    "strict_300": STRICT_300,
    "quote": QUOTE,
    "quote_300": QUOTE_300,
}


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def apply_profile(text: Column, profile: TextProfile) -> Column:
    """Remove the profile's characters, then truncate to its maximum length."""
    for character in profile.removed:
        text = F.replace(text, F.lit(character))
    return (
        text if profile.max_length is None else F.substring(text, 1, profile.max_length)
    )


def clean_text(text: Column, profile: TextProfile) -> Column:
    """Convert empty strings to null, then apply the profile. Strings emptied by the profile stay empty."""
    return apply_profile(empty_to_null(text), profile)


def join_list(values: Column) -> Column:
    """Join an array with commas, without escaping. Return null if it has no non-null elements."""
    return F.when(F.array_size(F.array_compact(values)) > 0, F.array_join(values, ","))


def strip_newlines(text: Column) -> Column:
    """Remove every CRLF and then every LF. A standalone CR is preserved."""
    return F.replace(F.replace(text, F.lit("\r\n")), F.lit("\n"))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address for comparison. Return null if the result is empty."""
    return empty_to_null(F.lower(F.trim(email)))


def split_addresses(addresses: Column) -> Column:
    """Split on commas or semicolons into trimmed, non-empty addresses. Null input yields an empty array."""
    entries = F.transform(
        F.split(F.coalesce(addresses, F.lit("")), "[,;]"), lambda entry: F.trim(entry)
    )
    return F.array_remove(entries, "")


def encode_path_segment(text: Column) -> Column:
    """Percent-encode text for use as a single segment of a URL or file path."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
