"""Structured Streaming loads that keep stored tables current as raw data lands."""
