"""Column functions for URLs scraped from web pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_absolute_url(link: Column, page_url: Column) -> Column:
    """Prefix '//host/x' with 'https:' and '/x' with the page's scheme and host. Other links are unchanged."""
    base_url = F.regexp_extract(page_url, r"^[^:/?#]+://[^/?#]*", 0)
    prefix = (
        F.when(link.startswith("//"), "https:")
        .when(link.startswith("/"), base_url)
        .otherwise("")
    )
    return F.concat(prefix, link)


def extract_document_id(url: Column) -> Column:
    """Return the first non-empty `id` query parameter, or 'unknown' if there is none.

    Uses regexes because scraped URLs can contain spaces and other characters that `parse_url` rejects.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    document_id = F.nullif(F.regexp_extract(query, r"(?:^|&)id=([^&]+)", 1), F.lit(""))
    return F.coalesce(document_id, F.lit("unknown"))
