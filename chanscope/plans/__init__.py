"""End-to-end jobs.  Each job takes a session and the folder holding the input
tables (``<root>/<table>.parquet``), composes operators, and returns a DataFrame;
jobs that write tables do so under a fresh folder of the session's checkpoint root
and return what they read back."""
