"""ML jobs on the movie data: scoring, prediction, record linkage and key synonym detection."""
