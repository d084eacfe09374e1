"""Runnable jobs: each takes a session and the folder of the stored tables and
returns its result as a DataFrame."""
