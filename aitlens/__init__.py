"""Spark analytics for spacecraft test campaigns.

Turns raw test-session logs and telemetry into triaged incidents: log parsing that keeps malformed
lines, limit classification, rolling drift detection, an isolation forest for unusual parameter
combinations, merged anomaly events, text clustering of log lines into incidents, knowledge-base
briefings and campaign-level scorecards. Every operator takes and returns Spark DataFrames and runs
over many sessions at once.
"""

__all__ = ["session"]
