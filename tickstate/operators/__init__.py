"""DataFrame operators: decode, enrich, latest-per-key, cells, quotes, activity and sketches."""
