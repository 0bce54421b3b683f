"""Generic DataFrame transformations, independent of the movie domain."""
