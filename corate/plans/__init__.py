"""Plans: whole jobs made of operators, sources and sinks."""
