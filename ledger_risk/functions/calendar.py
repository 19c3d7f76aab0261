"""Calendar arithmetic on hour offsets from the start of the month."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_risk.domain import DAYS_PER_WEEK, HOURS_PER_DAY, SATURDAY, TIME_PERIODS


def day_index(hour: Column) -> Column:
    """Return the zero-based day index for ``hour``."""
    return F.floor(hour / HOURS_PER_DAY)


def hour_of_day(hour: Column) -> Column:
    """Return the hour of the day (0 to 23), including for negative hour offsets."""
    return F.pmod(hour, HOURS_PER_DAY).cast("int")


def time_period(hour: Column) -> Column:
    """Return Night, Morning, Afternoon or Evening, or null for midnight or a null hour."""
    period_by_hour = ["NULL"] * HOURS_PER_DAY
    for period, (start_hour, end_hour) in TIME_PERIODS.items():
        for clock_hour in range(start_hour, end_hour + 1):
            period_by_hour[clock_hour] = f"'{period}'"
    return F.get(F.expr(f"array({', '.join(period_by_hour)})"), hour_of_day(hour))


def is_weekend(hour: Column) -> Column:
    """Return 1 on Saturdays and Sundays, otherwise 0 (including for a null hour)."""
    return F.when(F.pmod(day_index(hour), DAYS_PER_WEEK) >= SATURDAY, 1).otherwise(0)
