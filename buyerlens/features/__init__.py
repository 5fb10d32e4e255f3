"""Customer-level and order-level features, including the customer_360 feature table."""
