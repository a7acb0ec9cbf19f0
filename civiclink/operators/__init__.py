"""DataFrame operators: linkage, profiling, lookup, extraction and vote analysis."""
