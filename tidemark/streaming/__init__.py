"""Structured Streaming jobs. Each builder returns stages to run with `runner.drain` or `runner.run_forever`."""
