"""Business reports on revenue, retention, logistics, sellers and the feature table."""
