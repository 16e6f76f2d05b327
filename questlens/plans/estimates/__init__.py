"""Low-cost approximate queries with known error, using bounded-size sketches or player samples."""
