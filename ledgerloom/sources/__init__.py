"""Reading and writing tables: raw files, layer tables, CSV export."""
