"""Structured Streaming entry points that update stored tables incrementally.

None uses a watermark, because fleet data arrives days or weeks late and no row may be dropped.
Each query checkpoints to the given folder. Restarting with the same folder, after a shutdown or
failure, resumes without losing or duplicating rows.
"""
