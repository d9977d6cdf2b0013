"""Structured Streaming jobs for continuous loading and running totals.

Every job resumes from its checkpoint without losing or duplicating rows. None uses a watermark:
bank corrections can arrive months late, and late data must not be dropped.
"""
