"""Streaming jobs that consume the sales topic or the change data capture (CDC) feed.

No job uses a watermark, so late data always updates the corresponding row. All jobs resume
from a checkpoint, and their results are independent of batch boundaries and arrival order.
"""
