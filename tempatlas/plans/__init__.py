"""Jobs taking a session and a folder of line tables, each returning a DataFrame."""
