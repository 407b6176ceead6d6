"""Sources: raw tables in a folder or catalog, landed API responses and the fetcher."""
