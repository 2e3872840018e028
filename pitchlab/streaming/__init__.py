"""Structured Streaming: headset message tokens, per-minute de-duplication,
vector parsing and live anomaly alerts."""
