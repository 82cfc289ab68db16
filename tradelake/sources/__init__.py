"""I/O for input folders, lake tables, raw files and the pages that link to them."""
