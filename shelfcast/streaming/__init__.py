"""Structured Streaming jobs: the sales feed kept clean, and stock requests answered as they arrive."""
