"""Marketing: the daily marketing table and advertising reports."""
