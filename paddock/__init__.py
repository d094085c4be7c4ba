"""paddock: a Spark lakehouse for motor-racing data.

Loads dated deliveries of eight racing datasets into a processed layer,
keeps presentation tables (race results, standings, era-neutral scores) up to
date per delivery, and reports on them with DataFrame and SQL queries.
"""
