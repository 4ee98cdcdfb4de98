"""Feed schemas, readers, the table catalog and stored named tables."""
