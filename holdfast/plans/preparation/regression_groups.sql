-- The group of each measure when the history is prepared for regression.
WITH scores AS MATERIALIZED (${fat_tail_scores}),
links AS MATERIALIZED (FROM (${score_correlations}) WHERE correlation >= 0.55)
SELECT metric, place, 'group_' || group_number AS group_name FROM (${linked_groups})
