"""Market basket analysis of products that are bought together."""
