"""Structured Streaming jobs.

Each job reads a source table as a file stream and incrementally updates tables in ``output_dir``.
By default it processes all available files, stops, and returns its main table. Restarting with the
same ``output_dir`` resumes from the checkpoint; with ``follow`` the job keeps running.

Late rows are never dropped, so there are no watermarks. A job's state is either bounded by the
number of weeks and articles, or persisted in its output tables.
"""
