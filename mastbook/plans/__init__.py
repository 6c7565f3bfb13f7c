"""Batch jobs, grouped by subject.

Each job takes a session and a source and returns a DataFrame. Jobs that write data also take a
``folder``, which defaults to a new folder in the session's checkpoint directory. The ``.sql`` file
named after each job is a reference implementation that the tests compare against.
"""
