"""Streaming jobs that update tables incrementally. None uses a watermark, because late data must never be dropped."""
