"""Subscription lifecycle jobs: churn rates, active periods and churn labels."""
