"""Customer analytics for an online marketplace, from raw exports to features, reports and models."""
