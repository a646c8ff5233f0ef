"""Reading tables from files, the catalog, a relational database and CSV exports."""
