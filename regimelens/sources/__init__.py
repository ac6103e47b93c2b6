"""Readers and writers: stored tables, raw downloads and result exports."""
