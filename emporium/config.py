"""Constants shared by every layer."""

from __future__ import annotations

import datetime as _dt

# Business day a run reports on when no day is given, and the first day of the
# warehouse history (the to-date tables start from nothing on that day).
DEFAULT_DAY = "2026-07-15"
FIRST_DAY = "2026-06-01"

# End date of open versions and partition of unfinished orders.
OPEN_END = "9999-12-31"

# Report horizons in days, top-k of ranked reports, streak length, churn gap.
HORIZONS = (1, 7, 30)
TOP_K = 3
STREAK_DAYS = 3
CHURN_DAYS = 7
RETURN_GAP_DAYS = 8
RETENTION_DAYS = 7

# Share of bad rows a report may carry and still be published.
MAX_BAD_RATIO = 0.1

# Business codes of the shop database.
ORDER_FINISHED = "1004"
PAYMENT_SUCCEEDED = "1602"
DIC_PAYMENT_METHOD = "11"
DIC_ACTIVITY_TYPE = "31"
DIC_COUPON_TYPE = "32"
DIC_COUPON_SCOPE = "33"

# Page ids with a special meaning in the click log.
PAGE_HOME = "home"
PAGE_DETAIL = "good_detail"
PAGE_REGISTER = "register"


def as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def shift(day: str | _dt.date, days: int) -> str:
    return (as_date(day) + _dt.timedelta(days=days)).isoformat()


def day_range(start: str, end: str) -> list[str]:
    first, last = as_date(start), as_date(end)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
