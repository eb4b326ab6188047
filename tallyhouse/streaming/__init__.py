"""Structured Streaming pipelines that incrementally update the bronze, silver and gold layers.

Each pipeline takes streaming DataFrames and returns a writer. Pass it to `run_streams` to run
continuously, or to `drain` to process the available data and stop.
"""
