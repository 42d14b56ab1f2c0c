SELECT seen.account_id, observation_date,
    count(*) FILTER (kind = 'post') AS post_per_month,
    count(*) FILTER (kind = 'newfriend') AS newfriend_per_month,
    count(*) FILTER (kind = 'like') AS like_per_month,
    count(*) FILTER (kind = 'adview') AS adview_per_month,
    count(*) FILTER (kind = 'dislike') AS dislike_per_month,
    count(*) FILTER (kind = 'unfriend') AS unfriend_per_month,
    count(*) FILTER (kind = 'message') AS message_per_month,
    count(*) FILTER (kind = 'reply') AS reply_per_month
FROM (SELECT DISTINCT account_id, observation_date FROM observations) AS seen
LEFT JOIN (SELECT *, event_type_name AS kind FROM account_events JOIN event_types USING (event_type_id)) AS acts
    ON acts.account_id = seen.account_id AND event_time > observation_date - 28 AND event_time <= observation_date
GROUP BY ALL
