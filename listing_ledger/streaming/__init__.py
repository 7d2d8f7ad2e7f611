"""Structured Streaming jobs over the files produced by a running crawl.

Pages and fragments can arrive weeks after they were fetched and must still be processed, so no job sets a
watermark. Instead, each keeps its state at the grain of its output, or in a table. Every job can be stopped
at any point and restarted from its checkpoint without losing or duplicating rows.
"""
