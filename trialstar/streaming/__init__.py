"""Structured Streaming jobs that incrementally maintain tables as pages and updates arrive.

The jobs do not use watermarks because updates can arrive weeks late and must not be dropped.
Results do not depend on arrival order, batching, duplicate deliveries or restarts.
"""
