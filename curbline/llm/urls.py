"""Column expressions for parsing URLs, and URL alias extraction from HTML."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""
)


def host_of(url: Column) -> Column:
    """Extract the host: the text from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. The result is empty if there is no ``://``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path_of(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL by dropping its scheme and fragment; null if it has no host."""
    path = when(path_of(url) == "", "/").otherwise(path_of(url))
    return when(
        host_of(url) != "", concat(host_of(url), path, _extract_url_part(url, 3))
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract (``url``, ``target``) edges from canonical links and meta refresh tags in ``html``.

    Relative targets are resolved against the page URL. Tags inside comments and scripts are
    ignored, and pages with a null ``html`` produce no edges.
    """
    stripped = pages.select(
        "url", regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("html")
    )
    links = concat(
        *(
            regexp_extract_all("html", lit(pattern))
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    edges = stripped.select("url", explode(links).alias("link"))
    link = replace(col("link"), lit("&amp;"), lit("&"))
    resolved = edges.select("url", _resolve(col("url"), link).alias("target"))
    return resolved.withColumn("target", _remove_dot_segments(col("target"))).dropna()


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_origin(url: Column) -> Column:
    return concat(substring_index(url, "://", 1), lit("://"), _extract_url_part(url, 1))


def _resolve(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base``; null for fragment-only links and URIs like ``mailto:``."""
    base_dir = regexp_extract(path_of(base), r"(?s)^(.*)/", 1)
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"), None)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .when(link.startswith("/"), concat(_extract_origin(base), link))
        .when(link.startswith("?"), concat(_extract_origin(base), path_of(base), link))
        .otherwise(concat(_extract_origin(base), base_dir, lit("/"), link))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == ".", path)
            .otherwise(concat(path, lit("/"), segment))
        )

    path = regexp_replace(path_of(url), r"(/\.\.?)\z", "$1/")
    segments = regexp_extract_all(path, lit("/([^/]*)"))
    return concat(
        _extract_origin(url),
        aggregate(segments, lit(""), apply_segment),
        _extract_url_part(url, 3),
    )
