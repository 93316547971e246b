"""Reading input tables and CSV files, and storing results."""
