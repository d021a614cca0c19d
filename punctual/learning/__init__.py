"""Delay classifiers on Spark ML, with data splitting, class balancing, hyperparameter tuning and scoring."""
