"""Reading the raw incident and weather tables and writing / reusing saved tables."""
