"""Analyses and jobs over the feed, one function per question."""
