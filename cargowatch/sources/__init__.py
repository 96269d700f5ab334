"""Inputs and outputs: typed table scans, the API request log, JSON bodies, sinks."""
