"""Reading snapshot tables and writing reports and tables."""
