"""Streaming jobs that incrementally update stored tables.

Late rows are never dropped, and results do not depend on input order, duplicates or micro-batch boundaries.
A job restarted with the same ``output_dir`` resumes from its checkpoint. By default it processes all
available data and returns its table; see :class:`fieldclock.streaming.runner.Pace`.
"""
