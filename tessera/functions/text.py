"""Text handling for comma-separated GPS lines and row keys.

Lines are never trimmed or case-folded; comparisons are on UTF-8 bytes,
which is Spark's default string ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A row key is the terminal id, one space, and the time of day HH:mm:ss.
TERMINAL_WIDTH = 10
# Raw log directories are named "gps_raw_log_" + yyyyMMdd: the day starts after 12 characters.
RAW_DIR_PREFIX_LEN = 12


def strip_trailing_commas(line: Column | str) -> Column:
    """Remove every comma at the very end of a line (devices pad with ',,')."""
    return F.rtrim(F.col(line) if isinstance(line, str) else line, F.lit(","))


def split_fields(line: Column | str) -> Column:
    """Fields of a line after trailing commas are removed; an empty line has one field."""
    return F.split(strip_trailing_commas(line), ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field i (0-based) or NULL when the line is shorter; never throws."""
    return F.get(fields, i)


def key_text(line: Column | str) -> Column:
    """A line's text before its first comma, or the whole line without one."""
    return F.substring_index(F.col(line) if isinstance(line, str) else line, ",", 1)


def build_row_key(terminal: Column, gps_time: Column) -> Column:
    """terminal + ' ' + HH:mm:ss, characters 12 to 19 of the fix time."""
    return F.concat(terminal, F.lit(" "), F.substring(gps_time, 12, 8))


def terminal_of_key(row_key: Column | str, width: int = TERMINAL_WIDTH) -> Column:
    """The terminal id as the first `width` characters of a row key."""
    return F.substring(F.col(row_key) if isinstance(row_key, str) else row_key, 1, width)


def terminal_before_space(row_key: Column | str) -> Column:
    """The terminal id as the text of a row key before its first space."""
    return F.substring_index(F.col(row_key) if isinstance(row_key, str) else row_key, " ", 1)


def day_of_value(value: Column | str) -> Column:
    """yyyyMMdd from the first 10 characters of a yyyy-MM-dd... value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.replace(F.substring(v, 1, 10), F.lit("-"), F.lit(""))


def day_of_raw_dir(dir_name: Column | str, prefix_len: int = RAW_DIR_PREFIX_LEN) -> Column:
    """The day of a raw log directory: its name without the first `prefix_len` characters."""
    d = F.col(dir_name) if isinstance(dir_name, str) else dir_name
    return F.substring(d, prefix_len + 1, 1 << 30)


def at_least(col: Column | str, n: int) -> Column:
    """NULL-safe check that a string has at least n characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.length(c) >= n, F.lit(False))
