-- A select list of the totals and ratios that derive from the eight counts.
post_per_month::BIGINT + newfriend_per_month + like_per_month + message_per_month + reply_per_month
    AS total_engagement,
dislike_per_month::BIGINT + unfriend_per_month AS negative_engagement,
total_engagement + negative_engagement + adview_per_month AS total_activity,
coalesce(dislike_per_month / nullif(greatest(like_per_month::BIGINT + dislike_per_month, 0), 0), 0) AS dislike_rate,
coalesce(unfriend_per_month / nullif(greatest(newfriend_per_month::BIGINT + unfriend_per_month, 0), 0), 0)
    AS unfriend_rate,
if(message_per_month > 0, reply_per_month / message_per_month, 0) AS reply_rate,
if(total_activity > 0, negative_engagement / total_activity, 0) AS negative_activity_share,
if(total_activity > 0, adview_per_month / total_activity, 0) AS adview_share
