"""I/O for table directories, CSV files and shared scratch storage."""
