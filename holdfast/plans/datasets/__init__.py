"""Jobs that build the datasets for analysis, training and scoring."""
