SELECT metric, skew_score, fattail_score, avg(${tamed_amount}) AS mean, stddev_samp(${tamed_amount}) AS std
FROM (${shaped_measures})
GROUP BY metric, skew_score, fattail_score
