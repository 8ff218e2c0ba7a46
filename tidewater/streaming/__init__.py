"""Structured Streaming: captured changes merged into warehouse tables as they arrive."""

__all__ = []
