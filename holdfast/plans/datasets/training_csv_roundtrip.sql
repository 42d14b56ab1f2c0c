SELECT * FROM training_export
