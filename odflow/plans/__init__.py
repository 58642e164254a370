"""End-to-end jobs over stored datasets: the map query, extracts, conversions and the cube."""
