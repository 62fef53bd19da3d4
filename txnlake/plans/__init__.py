"""Runnable jobs: each function takes a session and the folder holding the
source export and returns the job's result as a DataFrame."""
