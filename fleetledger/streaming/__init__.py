"""Streaming jobs that keep stored tables up to date as source rows arrive.

Flights and reports can arrive months late and must not be dropped, so their jobs have no watermark. Work orders and
maintenance events arrive in event-time order, so their jobs use a watermark to evict finalized state.

Each job stores its checkpoint with its tables in ``output`` and writes every micro-batch under its batch ID. When
restarted on the same folder, it resumes without losing or duplicating rows.
"""
