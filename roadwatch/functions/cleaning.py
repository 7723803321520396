"""Column expressions that type and clean raw passage text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The unread-plate placeholder the cameras write when recognition fails.
UNREAD_PLATE = "未识别"

# White space trimmed from both ends of every text field: space, tab, CR, LF, FF, VT.
_WHITE_SPACE = " \t\r\n\f\u000b"
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} [0-4]\d:[0-5]\d:[0-5]\d$"


def trim_text(c: Column) -> Column:
    """Text without white space at both ends."""
    # Every white space sorts before "!"; most texts have none and need no search.
    return F.when((c >= "!") & (F.substring(c, -1, 1) >= "!"), c).otherwise(F.trim(c, F.lit(_WHITE_SPACE)))


def not_empty(c: Column) -> Column:
    """The text, or NULL where it is empty."""
    return F.when(c != "", c)


def clean_text(c: Column) -> Column:
    """Trim white space at both ends; empty text becomes NULL."""
    return not_empty(trim_text(c))


def pad_digits(c: Column, width: int) -> Column:
    """Left-pad text of 1 to width-1 digits with zeros to ``width``; leave anything else alone."""
    return F.when(c.rlike(rf"^[0-9]{{1,{width - 1}}}$"), F.lpad(c, width, "0")).otherwise(c)


def parse_date(c: Column) -> Column:
    """'yyyy-MM-dd' text as a date, NULL when it is not a real date in that form."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def parse_action_time(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with hour 00-47 as midnight of its date plus h, m and s.

    The feed writes times just after midnight as hour 24 or 25 of the previous day; adding the
    clock fields to midnight rolls them into the next day.  The pattern admits minutes and
    seconds 00-59 and hours 00-49; hours above 47 are refused separately.
    """
    day = F.substring(c, 1, 10).try_cast("date")
    hour = F.substring(c, 12, 2).cast("int")
    seconds = hour * 3600 + F.substring(c, 15, 2).cast("int") * 60 + F.substring(c, 18, 2).cast("int")
    stamp = F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
    is_time = c.rlike(_TIME_PATTERN)
    # Times of the day itself are timestamps as they are written, which is quicker to read.
    return F.when(is_time & (F.substring(c, 12, 2) < "24"), F.substring(c, 1, 19).try_cast("timestamp_ntz")).when(is_time & (hour <= 47), stamp)


def parse_speed(c: Column) -> Column:
    """Integer value of an optional minus sign followed by digits, else NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def clean_plate(c: Column) -> Column:
    """Trimmed plate; NULL when empty or the unread placeholder."""
    return known_plate(clean_text(c))


def known_plate(plate: Column) -> Column:
    """The plate, or NULL where it is the unread placeholder."""
    return F.when(plate != UNREAD_PLATE, plate)
