WITH observations AS MATERIALIZED (${observation_sampling})
FROM (${training_dataset_build})
