"""Text of web pages, and what their markup and address say about the language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without prose, comments, other tags, and character references.
MARKUP = r"(?is)<(script|style|template|nav)\b.*?</\1\s*>|<!--.*?-->|<[a-z/!?][^>]*>|&#?\w+;"


def page_text(html: Column | str) -> Column:
    """The text between the tags of a page, without scripts, styles and navigation."""
    return F.btrim(F.regexp_replace(html, MARKUP, " "), F.lit(" \t\r\n"))


def markup_language(html: Column | str) -> Column:
    """The language that the ``html`` element declares, without its region and in lower case; null if none."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?\s*([a-z]+)", 1)
    return F.lower(F.nullif(found, F.lit("")))


def url_host(url: Column | str) -> Column:
    """The host of an address in lower case, without user and port; null if it has none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.lower(F.nullif(found, F.lit("")))


def host_suffix(host: Column | str) -> Column:
    """The last label of a host name, such as ``de``; null for numeric addresses and single labels."""
    return F.nullif(F.regexp_extract(host, r"\.([^.\d][^.]*)\.?$", 1), F.lit(""))
