"""Jobs that transform metrics and categorical columns into model features."""
