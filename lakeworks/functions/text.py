"""Text rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name used when a URL ends in '/'.
DEFAULT_FILE_NAME = "download.bin"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(status: Column | str) -> Column:
    """Order status compared loosely: outer spaces removed, lower case ('PAID', ' paid' -> 'paid')."""
    return F.lower(F.trim(_col(status)))


def url_file_name(url: Column | str) -> Column:
    """Text after the last '/', query string included; ``download.bin`` when that is empty."""
    return F.coalesce(F.nullif(F.substring_index(_col(url), "/", -1), F.lit("")), F.lit(DEFAULT_FILE_NAME))


def landing_path(source_id: Column | str, run_date: Column | str, url: Column | str) -> Column:
    """Relative landing path ``raw/files/<source_id>/<YYYY-MM-DD>/<file name>``."""
    return F.concat_ws(
        "/", F.lit("raw/files"), _col(source_id), F.date_format(_col(run_date), "yyyy-MM-dd"), url_file_name(url)
    )


def escapes_root(path: Column | str) -> Column:
    """True when a relative path could leave its root: '.' or '..' segments, empty segments, a leading '/'."""
    segments = F.split(_col(path), "/")
    return (
        F.startswith(_col(path), F.lit("/"))
        | F.array_contains(segments, "..")
        | F.array_contains(segments, ".")
        | F.array_contains(segments, "")
    )


def normalize_email(email: Column | str) -> Column:
    """E-mail compared loosely: outer white space removed and lower-cased; empty becomes null."""
    trimmed = F.regexp_replace(_col(email), r"^\s+|\s+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))
