"""Structured Streaming jobs.

None of them sets a watermark. Event times come from client clocks, so one future-dated event
would advance a watermark past live traffic, and late events must never be dropped.
"""
