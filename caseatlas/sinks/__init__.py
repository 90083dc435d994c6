"""Writers: stored tables, date-partitioned reloads and map exports."""
