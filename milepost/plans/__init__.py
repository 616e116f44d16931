"""Batch jobs and reports, grouped by subject area.

Each module has two layers. Transforms take and return DataFrames. Jobs take ``(spark, source_dir)``,
read their sources and call the transforms; those that publish also take an ``output_dir``.
"""
