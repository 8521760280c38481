"""Extract the host and path from a URL. Both are empty strings if the URL is null or has no `://`."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?`, `#` or the end of the URL."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end of the URL."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)
