"""The anomaly model: features, the Isolation Forest, scores, storage and diagnostics."""
