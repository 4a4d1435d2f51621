"""Jobs: each reads the landed and staged tables from a folder and returns a DataFrame."""
