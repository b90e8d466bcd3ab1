"""tunelens: Spark-native analytics for music catalogs.

The library turns raw track listings (one row per listing of a track under a
genre, with audio features and a popularity score) into the answers a label's
analysts ask for: which genres are under-supplied, which artists are emerging,
what separates hits from near-hits, which overlooked tracks resemble hits, and
how well popularity can be predicted from audio features.

Every operator is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so Catalyst prunes columns, pushes filters into the
scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
