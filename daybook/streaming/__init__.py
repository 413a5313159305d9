"""The daily run driven by Structured Streaming over arriving landing drops."""
