"""Sources: monthly trip files, station documents, feed URLs and databases."""
