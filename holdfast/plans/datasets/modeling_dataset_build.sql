SELECT *, ${engagement_columns}
FROM (FROM (${cleaned_training_export}) WHERE COLUMNS(*) IS NOT NULL)
