"""Structured Streaming jobs that incrementally update stored tables.

A function such as ``keep_locations`` takes a streaming DataFrame and a ``TableStore`` and returns
a writer, which the caller starts with the trigger of their choice. The matching ``stream_...``
function runs that job on a stored layer's unprocessed files and returns the table.

Pings can arrive days late and must still be counted, so an event-time watermark cannot evict state.
Unbounded state is therefore stored in tables partitioned by date. Each batch reads only the
partitions it can affect, filters them to its own keys, and writes only the rows that change.
"""
