"""Writers: delimited text, partitioned and versioned datasets, exports to tables."""
