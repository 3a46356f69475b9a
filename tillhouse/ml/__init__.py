"""Training tables, models and evaluation for warranty risk and customer churn."""
