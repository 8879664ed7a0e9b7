"""Loads that run continuously on Structured Streaming.

A sale may be resent or arrive years late, so no watermark can bound the state. Each stream
therefore keeps its state in a warehouse table, which can be queried while the stream runs.
"""
