"""Column expressions for parsing URLs and storage paths."""

from pyspark.sql import Column
from pyspark.sql.functions import get, left, length, split, substring_index


def url_domain(url: Column | str) -> Column:
    """Return the third ``/``-separated segment of a URL, or null if there is none.

    This is not a parsed hostname: case, ``www.``, user info, port and any query string directly
    after the host are preserved.
    """
    return get(split(url, "/", 4), 2)


def object_name(path: Column | str) -> Column:
    """Return the part of a path after the last ``/``, or the whole path if there is none."""
    return substring_index(path, "/", -1)


def object_folder(path: Column | str) -> Column:
    """Return the part of a path before the last ``/``, or an empty string if there is none."""
    return left(path, length(path) - length(object_name(path)) - 1)
