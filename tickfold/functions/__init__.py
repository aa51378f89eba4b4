"""Column expressions shared by all plans. None of them depends on the session time zone."""
