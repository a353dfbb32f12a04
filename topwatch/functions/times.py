"""Start and end times written as 17 digits, ``yyyyMMddHHmmssSSS``.

Both times are local wall-clock text of the same zone, so the difference is
taken on the wall-clock values themselves: no time zone or daylight shift is
applied, and the session time zone never matters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _date(text: Column) -> Column:
    return F.call_function("try_to_date", F.substring(text, 1, 8), F.lit("yyyyMMdd"))


def ts17_is_valid(text: Column, whole: bool = False) -> Column:
    """True when ``text`` starts with 17 digits forming a real date and time.

    With ``whole`` the text must be exactly those 17 digits. The month must be
    01-12, the day must exist, hours 00-23, minutes and seconds 00-59.
    """
    pattern = r"^[0-9]{17}\z" if whole else "^[0-9]{17}"
    check = (
        text.rlike(pattern)
        & _date(text).isNotNull()
        & (_part(text, 9, 2) <= 23)
        & (_part(text, 11, 2) <= 59)
        & (_part(text, 13, 2) <= 59)
    )
    return F.coalesce(check, F.lit(False))


def ts17_millis(text: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00.000 of the same wall clock.

    Only meaningful where :func:`ts17_is_valid` holds; NULL otherwise.
    """
    return (
        F.unix_date(_date(text)).cast("bigint") * F.lit(_MS_PER_DAY)
        + _part(text, 9, 2).cast("bigint") * 3_600_000
        + _part(text, 11, 2).cast("bigint") * 60_000
        + _part(text, 13, 2).cast("bigint") * 1_000
        + _part(text, 15, 3).cast("bigint")
    )
