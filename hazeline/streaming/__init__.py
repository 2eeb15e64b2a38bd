"""Structured Streaming jobs that incrementally update stores, features and forecasts.

They expect each feed's rows in fetch order. Every write is idempotent, so results do not depend
on micro-batch boundaries, replays or restarts.
"""
