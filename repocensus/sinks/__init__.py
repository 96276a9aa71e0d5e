"""Writers for text reports, tables and files. They never overwrite or delete existing output."""
