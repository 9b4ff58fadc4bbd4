"""Structured Streaming jobs that incrementally update tables as files arrive.

Stays and lab results arrive weeks or months late and must not be dropped, so no job uses a watermark. Output does not
depend on arrival order, batch sizes or restarts.
"""
