"""Streaming versions of the daily batch jobs, which process pages as they arrive.

Pages can arrive days late and must not be dropped, so these streams use no watermark. State is kept in the stored
tables, which are updated when late rows arrive. Results do not depend on micro-batch boundaries or restarts.
"""
