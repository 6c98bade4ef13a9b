"""Column expressions that require no shuffle and are independent of the session time zone."""
