"""Jobs and queries that parse stored search and listing pages into the scraped listings table."""
