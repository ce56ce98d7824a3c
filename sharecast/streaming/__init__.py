"""Streamed and load-driven maintenance of totals and the share panel, kept as
committed snapshots so restarts resume without double counting."""
