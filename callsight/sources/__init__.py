"""Table schemas, the catalog that reads them, and curation of raw deliveries."""
