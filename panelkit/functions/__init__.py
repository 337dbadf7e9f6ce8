"""Column expressions shared by the jobs; all but the text normaliser are JVM built-ins."""
