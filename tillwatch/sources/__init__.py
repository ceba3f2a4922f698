"""Storage layer: input tables, partitioned output tables, message topics and the model store.

Writers require one file system guarantee: atomic directory renames.
"""
