"""Generic DataFrame operators the retail jobs are built from."""
