"""Runnable jobs: each analysis bound to a data location, and the scripted runs."""
