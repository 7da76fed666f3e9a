"""String column transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_split(line: Column, delimiter: str = ",") -> Column:
    """Remove every single quote, double quote and white-space character
    (interior ones too), then split on ``delimiter``."""
    return F.split(F.regexp_replace(line, r"['\"\s]", ""), delimiter)


def normalize_name(col: Column) -> Column:
    """Trim surrounding white space and upper-case; blank becomes null.

    Interior spaces and accented letters are kept unchanged."""
    trimmed = F.upper(F.trim(col))
    return F.when(trimmed != "", trimmed)


def recode_contains(col: Column, needle: str, hit: str, miss: str,
                    lower: bool = False) -> Column:
    """Label a value by whether it contains ``needle``; nulls get ``miss``."""
    c = F.lower(col) if lower else col
    return F.when(F.coalesce(c.contains(needle), F.lit(False)), F.lit(hit)).otherwise(F.lit(miss))


def extract_or_null(col: Column, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of ``pattern``, or null when it does not match
    (``regexp_extract`` alone returns an empty string)."""
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def url_host(url: Column) -> Column:
    """Host of a URL: text after ``://`` up to the next ``/``, ``:`` or end,
    lower-cased, with one leading ``www.`` removed.  Null without ``://``."""
    host = F.lower(extract_or_null(url, r"://([^/:]*)"))
    return F.regexp_replace(host, r"^www\.", "")


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, each lower-cased, as an
    array.  Words are cut before lower-casing, so a letter whose lower case
    is not a single letter cannot split a word."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)
