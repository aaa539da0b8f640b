"""DataFrame-to-DataFrame operators: decode, route, flatten, keep-latest, enrich, merge."""
