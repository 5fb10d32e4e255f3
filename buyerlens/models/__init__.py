"""Models trained on the cleaned tables and evaluated on a holdout period."""
