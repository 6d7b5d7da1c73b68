"""DataFrame -> DataFrame operators, grouped by the part of the library they serve."""
