"""Batch jobs that read and write stored layers, from full builds to incremental refreshes."""
