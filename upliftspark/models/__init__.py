"""Churn model training, persistence, scoring and inspection."""
