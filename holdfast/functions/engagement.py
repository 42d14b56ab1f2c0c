"""Engagement features: totals and ratios of the eight event counts."""

from holdfast.columns import COUNT_SUFFIX, EVENT_TYPES
from holdfast.functions.numbers import ratio_or_zero

# Event types that signal positive or negative engagement. Ad views count only toward total activity.
POSITIVE_TYPES = ("post", "newfriend", "like", "message", "reply")
NEGATIVE_TYPES = ("dislike", "unfriend")


def sum_event_counts(*event_types: str) -> str:
    return (
        "("
        + " + ".join(
            f"bigint({event_type}{COUNT_SUFFIX})" for event_type in event_types
        )
        + ")"
    )


def engagement_feature_exprs() -> dict[str, str]:
    """Return the derived feature expressions, shared by training and scoring to prevent training/serving skew."""
    total_activity = sum_event_counts(*EVENT_TYPES)
    negative_engagement = sum_event_counts(*NEGATIVE_TYPES)
    return {
        "total_engagement": sum_event_counts(*POSITIVE_TYPES),
        "negative_engagement": negative_engagement,
        "total_activity": total_activity,
        "dislike_rate": ratio_or_zero(
            sum_event_counts("dislike"), sum_event_counts("like", "dislike")
        ),
        "unfriend_rate": ratio_or_zero(
            sum_event_counts("unfriend"), sum_event_counts("newfriend", "unfriend")
        ),
        "reply_rate": ratio_or_zero(
            sum_event_counts("reply"), sum_event_counts("message")
        ),
        "negative_activity_share": ratio_or_zero(negative_engagement, total_activity),
        "adview_share": ratio_or_zero(sum_event_counts("adview"), total_activity),
    }
