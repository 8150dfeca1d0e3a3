"""Structured Streaming jobs that incrementally update stored results and resume from checkpoints.

No job sets a watermark: readings and corrections can arrive years late and must not be dropped.
"""
