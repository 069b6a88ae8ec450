"""Business definitions and default parameters shared by all reports."""

from datetime import date, datetime
from decimal import Decimal

# Stored with every metric. Increment it whenever a definition below or a KPI formula changes.
METRIC_VERSION = "1"

# Status comparisons are case- and whitespace-sensitive.
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REVERSED")
CLOSED_STATUSES = ("PAID", "CLOSED", "WRITEOFF")

# The most common call time zones. Listing a zone only speeds up its conversion to UTC.
COMMON_ZONES = ("Asia/Kolkata", "Asia/Dubai", "UTC")

CHANNELS = ("CALL", "SMS", "WHATSAPP", "FIELD_VISIT")
NO_TOUCH = "NO_PRIOR_INTERACTION"
ATTRIBUTION_DAYS = 30
ATTRIBUTION_WINDOWS = (7, 14, 30)

# Cost per interaction, in rupees.
UNIT_COSTS = {
    "CALL": Decimal("6.00"),
    "SMS": Decimal("0.20"),
    "WHATSAPP": Decimal("0.60"),
    "FIELD_VISIT": Decimal("250.00"),
}

# Days after the promised date during which a payment still fulfills a promise to pay.
PROMISE_GRACE_DAYS = 3

# Days for which a reported period still accepts late-arriving rows.
CORRECTION_DAYS = 30

# The as-of timestamp for features and maturity. All naive timestamps are UTC.
AS_OF = datetime(2026, 9, 1)

# The month whose change the executive report explains, and the month for which accounts are ranked.
HEADLINE_MONTH = date(2026, 3, 1)
SCORING_MONTH = date(2026, 8, 1)

# Cutoff dates for replaying history as a series of incremental deliveries.
DELIVERY_CUTOFFS = (date(2026, 7, 1), date(2026, 8, 1))

# The inclusive date range of late-arriving rows accepted by a simulated backfill.
BACKFILL_DAYS = (date(2026, 1, 1), date(2026, 3, 31))

# The targeting investment, in rupees, and the percentage uplift assumed by each scenario.
CRORE = 10_000_000
INVESTMENT = 10 * CRORE
SCENARIOS = {"Downside": 2, "Base": 5, "Upside": 10}
BREAK_EVEN_UPLIFT_PCT = 4.6

# The targeting pilot's cutover date, and the thresholds used to bin covariates when comparing its arms.
PILOT_CUTOVER = date(2026, 5, 1)
DPD_BAND_LIMITS = (30, 90)
LARGE_BALANCE = 100_000
