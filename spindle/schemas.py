"""Declared shapes of the feeds and of the curated catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# Physical format labels an edition may carry, exactly as the catalogue spells them.
FORMAT_LABELS = (
    "CD", "Vinyl", "Cassette", "Flexi-disc", "CDr", "Box Set", "File", "All Media",
    "Lathe Cut", "DVD", "VHS", "Reel-To-Reel", "Shellac", "Blu-ray", "SACD",
    "8-Track Cartridge", "Floppy Disk",
)

# Condition grades of an owned copy, best first.
CONDITION_GRADES = ("M", "NM", "EX", "VG+", "VG", "G", "F")

FEEDS = ("users", "albums", "editions", "tracks", "wishes", "copies")

# Feed columns in file order; the raw tables add src_file and loaded_at.
FEED_COLUMNS = {
    "users": ["full_name", "username", "email", "password"],
    "albums": ["album_id", "album_title", "album_year", "band_id", "band_name",
               "band_url", "genres", "cover_url"],
    "editions": ["album_id", "edition_year", "country", "format"],
    "tracks": ["album_id", "track_title", "duration"],
    "wishes": ["username", "album_title", "album_year"],
    "copies": ["username", "album_title", "album_year", "edition_year", "country",
               "format", "condition"],
}

# Columns of an offer as delivered.
OFFER_COLUMNS = ["offer_id", "album_title", "album_year", "edition_year", "country", "format", "condition", "price", "offered_on"]

# Feed columns that hold catalogue numbers; all others are text.
ID_COLUMNS = ("album_id", "band_id")

LOAD_COLUMNS = ["src_file", "loaded_at"]

ALBUM = ["album_title", "album_year"]
EDITION = ["country", "edition_year", "format", "album_title", "album_year"]

CURATED_TABLES = ("users", "bands", "albums", "album_genres", "editions", "tracks",
                  "wishes", "copies")


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()

CURATED_SCHEMAS = {
    "users": _struct([("username", S), ("email", S), ("full_name", S), ("password", S)]),
    "bands": _struct([("band_name", S), ("band_url", S)]),
    "albums": _struct([("album_title", S), ("album_year", I), ("cover_url", S),
                       ("band_name", S)]),
    "album_genres": _struct([("album_title", S), ("album_year", I), ("genre", S)]),
    "editions": _struct([("country", S), ("edition_year", I), ("format", S),
                         ("album_title", S), ("album_year", I)]),
    "tracks": _struct([("track_title", S), ("duration_s", I), ("album_title", S),
                       ("album_year", I)]),
    "wishes": _struct([("username", S), ("album_title", S), ("album_year", I)]),
    "copies": _struct([("username", S), ("album_title", S), ("album_year", I),
                       ("country", S), ("edition_year", I), ("format", S),
                       ("condition", S), ("copy_id", L)]),
}

# Primary keys of the curated tables.
PRIMARY_KEYS = {
    "users": ["username"],
    "bands": ["band_name"],
    "albums": ["album_title", "album_year"],
    "album_genres": ["album_title", "album_year", "genre"],
    "editions": EDITION,
    "tracks": ["track_title", "album_title", "album_year"],
    "wishes": ["username", "album_title", "album_year"],
    "copies": ["username", "album_title", "album_year", "country", "edition_year",
               "format", "copy_id"],
}

# References between curated tables: (child, child columns, parent, parent columns).
FOREIGN_KEYS = [
    ("albums", ["band_name"], "bands", ["band_name"]),
    ("album_genres", ALBUM, "albums", ALBUM),
    ("editions", ALBUM, "albums", ALBUM),
    ("tracks", ALBUM, "albums", ALBUM),
    ("wishes", ["username"], "users", ["username"]),
    ("wishes", ALBUM, "albums", ALBUM),
    ("copies", ["username"], "users", ["username"]),
    ("copies", ALBUM, "albums", ALBUM),
    ("copies", EDITION, "editions", EDITION),
]

# Values that must be present in a curated row.
REQUIRED_COLUMNS = {
    "users": ["email", "full_name", "password"],
    "copies": ["condition", "copy_id"],
}
