"""Structured Streaming jobs that incrementally update the batch results as files arrive.

The jobs use no watermarks, so late rows are never dropped: each row counts toward its event date whenever it arrives.
"""
