"""Gold layer: the three fact tables, their views and their dimensions."""
