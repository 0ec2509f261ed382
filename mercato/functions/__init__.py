"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schema import MEAN_MONEY, SUM_MONEY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, a space, last name; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as decimal(22,2), the type of a sum of line totals."""
    return F.sum(col(c)).cast(SUM_MONEY)


def half_up_ratio(numerator: Column, denominator: Column, scale: int = 2,
                  kind: T.DataType = MEAN_MONEY) -> Column:
    """numerator / denominator rounded half up in decimal; null when the denominator is 0 or null.

    Dividing decimals keeps enough places that the single rounding is exact,
    unlike rounding a mean that ``avg`` already rounded to six places.
    """
    ratio = F.try_divide(numerator.cast(T.DecimalType(28, 2)), denominator.cast(T.DecimalType(18, 0)))
    return F.round(ratio, scale).cast(kind)


def pct_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 × part / whole rounded half up, as a double; null when whole is 0 or null."""
    ratio = F.try_divide((part * F.lit(100)).cast(T.DecimalType(30, 2)), whole.cast(T.DecimalType(24, 2)))
    return F.round(ratio, scale).cast(T.DoubleType())


def month_key(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def weekday_number(d: str | Column) -> Column:
    """Day of week with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(col(d)) - 1


def weekday_name(d: str | Column) -> Column:
    return F.date_format(col(d), "EEEE")


def stock_level(stock: str | Column = "stock") -> Column:
    s = col(stock)
    return (F.when(s == 0, "OUT OF STOCK")
            .when(s <= 10, "CRITICAL - reorder now")
            .when(s <= 30, "LOW - plan reorder")
            .otherwise("HEALTHY"))


# Price bands of the catalog: label, lower bound (inclusive), upper bound (exclusive).
PRICE_BANDS = (
    ("budget (<50)", None, 50),
    ("mid (50-150)", 50, 150),
    ("premium (150-300)", 150, 300),
    ("luxury (300+)", 300, None),
)


def price_band(price: str | Column = "price") -> Column:
    p = col(price)
    return (F.when(p < 50, PRICE_BANDS[0][0])
            .when(p < 150, PRICE_BANDS[1][0])
            .when(p < 300, PRICE_BANDS[2][0])
            .when(p.isNotNull(), PRICE_BANDS[3][0]))


def calendar_age(d: str | Column, as_of: dt.date) -> tuple[Column, Column, Column]:
    """Years, months and days from d to as_of, borrowing like a calendar.

    Fields of the later date minus those of the earlier; negative days borrow
    the length of the earlier date's month, negative months borrow 12. A date
    after as_of gives the negated age.
    """
    day = col(d)
    ref = F.lit(as_of)
    future = day > ref
    early = F.when(future, ref).otherwise(day)
    late = F.when(future, day).otherwise(ref)
    years = F.year(late) - F.year(early)
    months = F.month(late) - F.month(early)
    days = F.dayofmonth(late) - F.dayofmonth(early)
    borrow_day = days < 0
    days = F.when(borrow_day, days + F.dayofmonth(F.last_day(early))).otherwise(days)
    months = F.when(borrow_day, months - 1).otherwise(months)
    borrow_month = months < 0
    months = F.when(borrow_month, months + 12).otherwise(months)
    years = F.when(borrow_month, years - 1).otherwise(years)
    sign = F.when(future, F.lit(-1)).otherwise(F.lit(1))
    return ((years * sign).cast("int"), (months * sign).cast("int"), (days * sign).cast("int"))


# Tokens are maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: str | Column) -> Column:
    """Lower-cased tokens of a text column, in order; empty for an empty or null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(col(text)), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))
