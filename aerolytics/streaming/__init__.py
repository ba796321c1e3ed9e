"""Structured Streaming versions of the incremental reports.

Each job reads a table as a file stream, runs until all available input is processed
(``availableNow``) and returns the final result table as a batch DataFrame. Progress is
kept in a checkpoint under the shared working folder, so a restart after a stop resumes
where it left off without losing or double counting rows.
"""
