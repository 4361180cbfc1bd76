"""Jobs that read and write the warehouse: loading, building, refreshing and maintenance."""
