"""Streaming of the paddock lakehouse."""
