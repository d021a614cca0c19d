"""Structured Streaming jobs that keep tables current while visit logs arrive late and out of order."""
