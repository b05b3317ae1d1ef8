"""Request validation and household generation on Structured Streaming."""
