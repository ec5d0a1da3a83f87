"""Structured Streaming jobs that keep stored tables up to date.

Offline devices deliver reviews months late, and incorrect clocks date them years ahead, so no job
sets a watermark, which would drop rows. Results are independent of arrival order, micro-batch
boundaries and restarts.
"""
