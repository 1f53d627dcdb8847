"""Naming conventions for folders, files and database tables."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    left,
    length,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Names and values that the tenants' downstream systems expect.
LOCAL_ZONE = "Europe/Helsinki"
EXPORT_PREFIX = "tapahtumat_"
REPORT_NAME = "esrs_report.json"
ARCHIVE_FOLDER = "history/"
STAGING_SUFFIX = "_stg"
SINGLE_BYTE_CHARSETS = ["iso-8859-1", "windows-1252"]
DEFAULT_CHARSET = "utf-8"


def folder(container: Column | str) -> Column:
    """Normalize a configured container path to end in exactly one slash."""
    return concat(regexp_replace(container, r"/+\z", ""), lit("/"))


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the parent folder of a path, including the trailing slash."""
    return left(path, length(path) - length(file_name(path)))


def archive_path(path: Column | str) -> Column:
    """Return a processed file's path in its folder's archive subfolder, keeping the file name."""
    return concat(parent_folder(path), lit(ARCHIVE_FOLDER), file_name(path))


def has_extension(path: Column | str, extension: str) -> Column:
    """Check whether a path ends in ``.<extension>`` (case-insensitive)."""
    return regexp_like(path, lit(rf"(?i)\.{extension}\z"))


def to_utc_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a ``datetime`` to a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_local_timestamp(
    utc_timestamp: Column, time_zone: str = LOCAL_ZONE
) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-dd_HHmm`` in local time.

    Uses string operations because ``date_format`` would convert through the session time zone.
    """
    local_timestamp = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast(
        "string"
    )
    return translate(substring_index(local_timestamp, ":", 2), " :", "_")


def export_name(
    utc_timestamp: Column, file_format: Column | str, tag: Column | None = None
) -> Column:
    """Build a timestamped export file name. ``tag`` distinguishes exports created in the same minute."""
    suffix = (
        format_local_timestamp(utc_timestamp)
        if tag is None
        else concat_ws("_", format_local_timestamp(utc_timestamp), tag)
    )
    return concat(lit(EXPORT_PREFIX), suffix, lit("."), lower(file_format))


def charset(file_encoding: Column | str) -> Column:
    """Resolve a tenant's export charset, falling back to UTF-8 for unknown encodings."""
    encoding = lower(file_encoding)
    return when(encoding.isin(SINGLE_BYTE_CHARSETS), encoding).otherwise(
        DEFAULT_CHARSET
    )


def content_type(file_format: Column | str, charset_name: Column | str) -> Column:
    media_type = when(lower(file_format) == "csv", "text/csv").otherwise(
        "application/octet-stream"
    )
    return concat(media_type, lit("; charset="), charset_name)


def typed_name(name: Column | str) -> Column:
    """Normalize a user-entered tenant name by trimming whitespace and lowercasing it."""
    return lower(regexp_replace(name, r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))


def table_name(tenant: Column | str) -> Column:
    """Convert a tenant name to a table name by replacing hyphens and spaces with underscores."""
    return translate(tenant, "- ", "__")
