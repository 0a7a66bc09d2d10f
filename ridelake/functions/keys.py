"""Surrogate keys of the star schema.

Every surrogate key is the lowercase hex MD5 of a natural key's text, so a key
can be computed wherever its natural key is at hand.  Facts therefore hash
inline instead of joining a dimension, which gives the same value as the join
(dimensions are built from the same silver rows) without a shuffle.
A NULL natural key gives a NULL surrogate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
HOUR_FORMAT = "yyyy-MM-dd HH:mm:ss"


def md5_key(text: Column) -> Column:
    return F.md5(text)


def day_text(day: Column) -> Column:
    return F.date_format(day, DAY_FORMAT)


def hour_text(hour: Column) -> Column:
    return F.date_format(hour, HOUR_FORMAT)


def date_key(day: Column) -> Column:
    """date_sk: MD5 of the day written yyyy-MM-dd."""
    return F.md5(day_text(day))


def composite_key(*parts: Column) -> Column:
    """MD5 of the parts written one after another; NULL if any part is NULL."""
    return F.md5(F.concat(*parts))
