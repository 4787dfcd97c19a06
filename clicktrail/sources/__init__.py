"""Reading and writing the tables and stores the jobs use."""
