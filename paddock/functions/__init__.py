"""Functions of the paddock lakehouse."""
