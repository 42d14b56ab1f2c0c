"""Jobs that compute behavioral metrics and maintain the metric store."""
