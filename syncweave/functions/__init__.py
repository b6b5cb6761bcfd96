"""Column functions: key parsing, time rendering and parsing, JSON reply schemas."""
