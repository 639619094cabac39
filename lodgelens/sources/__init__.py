"""I/O for pipeline tables, delivered files and the shared working directory."""
