"""DataFrame -> DataFrame building blocks: events, translation, enrichment, filters, views."""
