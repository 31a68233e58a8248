"""Model training and evaluation on historical churn and retention actions."""
