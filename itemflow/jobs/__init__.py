"""Batch jobs that read from input paths and write to output paths.

A job never modifies its inputs. It writes under a new ``out_dir`` and returns a scan of its main
output, so a failed run leaves the existing table intact.
"""
