"""Streaming jobs that incrementally update a table as source files arrive.

Each call processes the files that arrived since the previous call, then returns the table. No job
sets a watermark, because tickets can arrive months late and must still be counted.
"""
