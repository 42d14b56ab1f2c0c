FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM (${cleaned_training_export}))
UNPIVOT (missing_rows FOR column_name IN (*))
WHERE missing_rows > 0
