"""Column expressions using only built-in Spark functions; nothing here runs in Python workers."""
