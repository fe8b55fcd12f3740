"""Clinical jobs built from the generic operators.

Builders take DataFrames and return DataFrames; job functions take a session
and the folder of the raw tables, read them, and call the builders.
"""
