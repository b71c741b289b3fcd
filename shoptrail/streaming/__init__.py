"""Structured Streaming jobs over the incoming action log.

Late data is never dropped, so the jobs use no watermarks, and their results don't depend on arrival
order or micro-batch boundaries. Each job can be stopped and restarted at any point.
"""
