"""Column expressions that use built-in Spark functions and are safe under ANSI mode."""
