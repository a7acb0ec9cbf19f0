"""Structured Streaming jobs over the post and state-request streams."""
