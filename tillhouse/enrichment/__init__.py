"""Jobs that enrich products with spec documents."""
