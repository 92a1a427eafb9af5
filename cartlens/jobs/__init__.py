"""Batch jobs that read a source or the saved fact table and write outputs to a target directory.

Each output is a subdirectory of the target. A rerun overwrites only those subdirectories.
"""
