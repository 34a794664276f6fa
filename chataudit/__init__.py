"""chataudit: Spark jobs over the activity logs of a chat service.

The library turns request, message, subscription and account logs into a
classified event feed, session summaries, additive rollups, security
detections with suppression and triage, message reports and exports, and a
retention report. Every operator is a function from DataFrames to
DataFrames; jobs that read a folder of tables live in ``chataudit.plans``.
"""

__all__ = ["config", "session"]
