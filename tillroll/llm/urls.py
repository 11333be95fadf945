"""Column expressions for parsing URLs. A null URL, or one without `://`, has an empty host and path."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text between the host and the next `?` or `#`."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify a different page. Return null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), path, _extract_url_part(url, 3)
    )


def lower_ascii(host: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)
