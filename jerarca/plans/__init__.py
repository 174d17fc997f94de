"""Jobs that read the tables from a folder and run the operators end to end."""
