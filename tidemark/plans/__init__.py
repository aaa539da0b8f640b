"""Jobs and reports built from the operators; each takes a session and a table folder."""
