"""Operators of the paddock lakehouse."""
