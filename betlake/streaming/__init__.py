"""Structured Streaming ingests: they read a landing table as a stream of arriving files and keep
stored tables current, surviving restarts through their checkpoints."""
