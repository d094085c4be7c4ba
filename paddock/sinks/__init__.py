"""Sinks of the paddock lakehouse."""
