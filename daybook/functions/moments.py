"""Reading order creation texts (``order_moment_created``) as calendar days.

Two layouts are accepted and each must match the whole text:

* US layout ``M/d/yyyy h:mm:ss AM|PM``: month, day and hour with one or two
  digits, a 12-hour clock (1-12) and a capital ``AM`` or ``PM``;
* ISO layout ``yyyy-MM-dd HH:mm:ss`` with a 24-hour clock (0-23).

The month must be 1-12 and the day must exist in that month. Anything else
(junk words, dashes, zero dates, month 13, lower-case am/pm) does not read.
The day is taken from the text itself, so no time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US layout: month, day, year.
US_MOMENT = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"
)
# ISO layout: year, month, day.
ISO_MOMENT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def moment_date(text: Column) -> Column:
    """The DATE a creation text names, or NULL when it does not read.

    The day of a whole-text match is read with a strict date parser, which
    rejects month 13 and 30 February.
    """
    day = F.substring_index(text, " ", 1)
    us = F.try_to_date(day, "M/d/yyyy")
    iso = F.try_to_date(day, "yyyy-MM-dd")
    return F.when(text.rlike(US_MOMENT), us).when(text.rlike(ISO_MOMENT), iso)


def moment_reads(text: Column) -> Column:
    """TRUE when the text reads as a timestamp, FALSE when it does not, NULL for NULL."""
    return F.when(text.isNotNull(), moment_date(text).isNotNull())


def moment_timestamp(text: Column) -> Column:
    """The TIMESTAMP_NTZ a creation text names, or NULL when it does not read. No time zone is involved."""
    us = F.to_timestamp_ntz(text, F.lit("M/d/yyyy h:mm:ss a"))
    iso = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    reads = moment_date(text).isNotNull()
    return F.when(text.rlike(US_MOMENT) & reads, us).when(text.rlike(ISO_MOMENT) & reads, iso)
