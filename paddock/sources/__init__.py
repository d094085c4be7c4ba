"""Sources of the paddock lakehouse."""
