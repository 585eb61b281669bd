"""Event-time window aggregations over a counter stream."""
