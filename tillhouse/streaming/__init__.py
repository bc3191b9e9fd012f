"""Structured Streaming jobs that update warehouse tables as files land in an inbox directory.

Late-arriving rows are treated as corrections and are never dropped for being late. Unbounded
state is stored in warehouse tables rather than in executor memory.
"""
