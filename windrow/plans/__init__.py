"""The batch jobs, by subject.

A job is a function of a session and a data folder that returns its result as a DataFrame. One that keeps
tables also takes ``output_dir`` and writes them into named folders below it; without it, it writes to a
new folder in the cluster's shared folder. Each ``sql`` folder restates its jobs' results in plain SQL.
"""
