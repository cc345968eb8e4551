"""Column expressions for parsing URLs. All components are empty if the URL has no ``://``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from marginwise.llm.text import ascii_lower, coalesce_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a slash, query or fragment."""
    return ascii_lower(regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding any query string or fragment."""
    return regexp_extract(coalesce_empty(url), _HOST_AND_PATH, 2)
