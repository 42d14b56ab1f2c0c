"""Default dates and business settings. Every job takes them as keyword arguments."""

from datetime import date

# The month over which churn rates are measured.
PERIOD_START = date(2020, 3, 1)
PERIOD_END = date(2020, 4, 1)

# The as-of date, and the start dates for observation sampling and weekly metrics.
AS_OF = date(2020, 5, 10)
FIRST_OBSERVATION = date(2020, 2, 9)
FIRST_METRIC_WEEK = date(2020, 2, 2)

# Inclusive end date for revenue reports.
CLOSING_DATE = date(2020, 5, 31)

# Train/test split date: observations on or after it form the test set.
TEST_START = date(2020, 4, 11)

# Count events over four full weeks so that each day of the week has equal weight.
MONTH_DAYS = 28

# Minimum tenure in days for scoring; newer customers have too little history.
MIN_TENURE = 14

# Percentage of customers the retention team can contact, and the percentages at which lift is reported.
TARGET_PCT = 10
BUDGETS = (5, 10, 20)

# Country codes grouped by region.
COUNTRY_GROUPS = {
    "North America": ("US", "CA"),
    "Western Europe": ("GB", "DE", "FR"),
    "Asia": ("JP",),
}

# Value groupings for each categorical column, used when preparing a full dataset.
CATEGORY_GROUPS = {
    "country": COUNTRY_GROUPS,
    "channel": {"appstore": ("appstore1", "appstore2")},
}

# Grid of inverse regularization strengths for the sparse regression, weakest regularization first.
C_VALUES = (0.64, 0.32, 0.16, 0.08, 0.04, 0.02, 0.01, 0.005, 0.0025)

# Maximum number of input files per streaming micro-batch.
FILES_PER_BATCH = 1_000
