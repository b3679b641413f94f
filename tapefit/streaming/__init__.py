"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Downloads can arrive weeks late and must still be processed, so no job sets a watermark. Every
update is idempotent: replaying a batch after a restart leaves the tables unchanged.
"""
