"""Structured Streaming jobs that incrementally update tables as raw rows arrive.

Rows may arrive months late and duplicates weeks apart, so no job sets a watermark: the final tables
are the same regardless of arrival order, batch size or restarts. Each job stores its checkpoint in
its target directory and resumes from it on restart.
"""
