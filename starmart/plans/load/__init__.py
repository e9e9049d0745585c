"""Jobs that write the mart: full and incremental loads, table maintenance and exports."""
