"""Runnable jobs: each reads the tables of a data folder, runs operators and
returns (and where the job says so, writes) its result."""
