"""Structured Streaming variants of the jobs, for links, tracking and crawls that arrive as files."""
