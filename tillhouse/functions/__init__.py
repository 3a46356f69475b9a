"""Column expressions for parsing the text, numbers, dates, JSON and CSV in the feeds."""
