"""Column builders: value coercion, flags, dates, money format, text tokenising."""
