-- Once every event has arrived, the stream's result is that of the batch job.
${observation_behavior}
