"""Spark-native analytics for learning-platform data.

Course batches, enrolments, assessment attempts, rolled-up activity, user accounts,
organisations, locations, consents, course trees and raw telemetry become progress,
response, certification, geography and consent-aware user reports, plus audit, repair
and migration change sets.  Every job is a lazy DataFrame plan built from Spark's own
expressions; nothing is collected to the driver except bounded lists of pivot keys.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
