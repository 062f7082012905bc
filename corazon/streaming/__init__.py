"""Incremental builds of the detail and summary tables with Structured Streaming.

Raw rows arrive as new files in a landing folder. Each stream keeps its progress in a checkpoint
folder, so it can be stopped and restarted at any time without losing or repeating input.
"""
