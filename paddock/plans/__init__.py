"""Plans of the paddock lakehouse."""
