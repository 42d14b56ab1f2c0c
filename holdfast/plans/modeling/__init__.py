"""Jobs that fit, validate and apply churn models."""
