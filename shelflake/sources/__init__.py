"""Reading and writing: landed tables, CSV files, scratch tables, logs and the warehouse."""
