"""Batch jobs and reports. Each takes a session and a source, and returns a DataFrame.

Jobs that write also take a `target` directory. If it is omitted, they do a dry run that writes to
scratch space, where outputs last for the lifetime of the Spark application.
"""
