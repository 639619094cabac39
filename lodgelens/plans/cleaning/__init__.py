"""Jobs and queries that clean the merged listings table."""
