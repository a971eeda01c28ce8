"""Sources: message topics and folders, document collections, wide-column cells and CSV files."""
