"""Structured Streaming jobs that incrementally update stored tables.

Station data can be corrected and resent months late, so no job sets a watermark and late rows are
never dropped. Each job stores its checkpoint and tables in one directory, processes all available
input and stops. Rerunning it on the same directory resumes from the checkpoint.
"""
