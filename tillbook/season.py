"""Default dates and reporting periods for the built-in queries."""

from datetime import date

from tillbook.periods import ONE_DAY, Period

OPENING_DAY = date(2024, 1, 1)
TODAY = date(2024, 3, 4)
TOMORROW = TODAY + ONE_DAY

ALL_DAYS = Period(OPENING_DAY, TODAY)
CLOSED_DAYS = Period.up_to(OPENING_DAY, TODAY)
LAST_WEEK = Period.before(TODAY, 7)
LAST_TWO_WEEKS = Period.before(TODAY, 14)
