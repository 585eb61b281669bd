"""Column expressions. All run in the JVM, except those in `json_values` and `user_defined`."""
