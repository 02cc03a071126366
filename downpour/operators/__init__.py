"""DataFrame operators: event projections and filters, the binned interval join, interval
merging, grid aggregation, de-duplication and upsert."""
