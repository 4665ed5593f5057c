"""Column functions for the coded and calendar fields of the log."""
