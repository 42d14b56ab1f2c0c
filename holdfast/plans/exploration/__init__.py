"""Jobs that audit a dataset and show how churn varies within it."""
