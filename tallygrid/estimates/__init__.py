"""Fast approximate queries with known error, based on sketches and order sampling."""
