"""Field names, mappings and schemas for the three film sources and their derived tables."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# A scraped page is a film if it has a director, an IMDb link and no episode count.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"
IMDB_ID = r"tt\d{7}"

# Infobox keys that hold alternative titles.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Infobox key aliases, highest precedence first. The trailing space in two of them is intentional.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Typed wiki columns mapped to their infobox keys, grouped into strings, parsed text and lists.
STRING_FIELDS = {"url": "url", "title": "title", "imdb_link": LINK_KEY}
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}
LIST_FIELDS = {
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
    "language": "Language",
    "production_companies": "Production company(s)",
}
WIKI_FIELDS = {**STRING_FIELDS, **PARSED_FIELDS, **LIST_FIELDS}

# The catalogue schema: columns in file order, data types of the non-string columns, and required
# (non-null) columns.
CATALOGUE_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
CATALOGUE_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}
CATALOGUE_REQUIRED = ("budget",)

# The columns of the movies table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# The schema of the ratings CSV files, and the column names used after loading.
RATING_FILE_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_RENAMES = dict(zip(RATING_FILE_SCHEMA.names, RATING_COLUMNS, strict=True))

# Each rating value from 0.5 to 5.0 mapped to its count column, e.g. 0.5 -> rating_0_5.
RATING_SCALE = {
    step / 2: f"rating_{step / 2}".replace(".", "_") for step in range(1, 11)
}
COUNT_COLUMNS = tuple(RATING_SCALE.values())
