"""Feed access: landed tables, JSON documents, HTML pages, CSV files and stored tables."""
