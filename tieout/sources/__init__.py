"""I/O for the landing folder, input tables, stored results and scratch space."""
