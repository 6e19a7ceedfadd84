"""Structured Streaming jobs that process all new data since their last run, then stop.

Every job upserts by key and keeps the highest version, so results are independent of arrival order
and replaying a batch after a failure is idempotent. Late data is never dropped.
"""
