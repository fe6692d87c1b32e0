"""Default parameters for the standard reports. Jobs accept overrides as keyword arguments."""

from datetime import date

from tallyhouse.operators.demand import Months

AS_OF = date(2026, 8, 31)

FORECAST_PRODUCT = "Barômetro Alísio 310"
TEST_QUARTER = Months(date(2026, 1, 1), date(2026, 3, 1))
TEST_YEAR = Months(date(2025, 4, 1), date(2026, 3, 1))

ANCHOR_PRODUCT = "Guincho Boreal 77"
HOLDOUT_START = date(2026, 1, 1)

NON_SALE_STATUSES = ("cancelled", "draft")

OLD_EXPORT = "baseline"
NEW_EXPORT = "followup"
