"""Event types, metric names and column sets shared across jobs."""

OBSERVATION_KEY = ("account_id", "observation_date")
LABELLED_KEY = (*OBSERVATION_KEY, "is_churn")
EXPORT_ORDER = ("observation_date", "account_id")

# Customer event types and their 28-day count columns.
EVENT_TYPES = (
    "post",
    "newfriend",
    "like",
    "adview",
    "dislike",
    "unfriend",
    "message",
    "reply",
)
COUNT_SUFFIX = "_per_month"
COUNT_COLUMNS = tuple(event_type + COUNT_SUFFIX for event_type in EVENT_TYPES)

# Totals and ratios derived from the counts.
ENGAGEMENT_FEATURES = (
    "total_engagement",
    "negative_engagement",
    "total_activity",
    "dislike_rate",
    "unfriend_rate",
    "reply_rate",
    "negative_activity_share",
    "adview_share",
)

# An account's plan, billing and plan changes as of an observation date.
PLAN_COLUMNS = (
    "current_plan",
    "current_mrr",
    "bill_period_months",
    "discount",
    "mrr_change",
    "upgrade_flag",
    "downsell_flag",
    "upgrade_last_90d",
    "downsell_last_90d",
)

# Stored metrics that become columns of the wide churn dataset.
METRIC_COLUMNS = (
    "like_per_month",
    "newfriend_per_month",
    "post_per_month",
    "adview_per_month",
    "dislike_per_month",
    "unfriend_per_month",
    "message_per_month",
    "reply_per_month",
    "account_tenure",
    "adview_per_post",
    "reply_per_message",
    "like_per_post",
    "post_per_message",
    "unfriend_per_newfriend",
    "dislike_pcnt",
    "newfriend_pcnt_chng",
    "days_since_newfriend",
)
CURRENT_METRIC_COLUMNS = (
    *METRIC_COLUMNS,
    "unfriend_per_newfriend_scaled",
    "unfriend_28day_avg_84day_obs",
)
NUMERIC_COLUMNS = ("customer_age", *METRIC_COLUMNS)
DEMOGRAPHIC_COLUMNS = ("channel", "country", "customer_age")
