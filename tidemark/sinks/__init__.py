"""Writers of keyed targets, dead letters and published messages."""
