-- A select list that spreads rows of metric_name and metric_value over the metrics of the wide dataset.
sum(if(metric_name = 'like_per_month', metric_value, 0)) AS like_per_month,
sum(if(metric_name = 'newfriend_per_month', metric_value, 0)) AS newfriend_per_month,
sum(if(metric_name = 'post_per_month', metric_value, 0)) AS post_per_month,
sum(if(metric_name = 'adview_per_month', metric_value, 0)) AS adview_per_month,
sum(if(metric_name = 'dislike_per_month', metric_value, 0)) AS dislike_per_month,
sum(if(metric_name = 'unfriend_per_month', metric_value, 0)) AS unfriend_per_month,
sum(if(metric_name = 'message_per_month', metric_value, 0)) AS message_per_month,
sum(if(metric_name = 'reply_per_month', metric_value, 0)) AS reply_per_month,
sum(if(metric_name = 'account_tenure', metric_value, 0)) AS account_tenure,
sum(if(metric_name = 'adview_per_post', metric_value, 0)) AS adview_per_post,
sum(if(metric_name = 'reply_per_message', metric_value, 0)) AS reply_per_message,
sum(if(metric_name = 'like_per_post', metric_value, 0)) AS like_per_post,
sum(if(metric_name = 'post_per_message', metric_value, 0)) AS post_per_message,
sum(if(metric_name = 'unfriend_per_newfriend', metric_value, 0)) AS unfriend_per_newfriend,
sum(if(metric_name = 'dislike_pcnt', metric_value, 0)) AS dislike_pcnt,
sum(if(metric_name = 'newfriend_pcnt_chng', metric_value, 0)) AS newfriend_pcnt_chng,
sum(if(metric_name = 'days_since_newfriend', metric_value, 0)) AS days_since_newfriend
