"""URL parsing and extraction of page aliases from canonical links and meta refresh tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslens.llm.words import ascii_lower, bind

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Captures link and meta tags. Comments and scripts are matched only so that their contents are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_PATTERN = r"(?i)(^|\s)canonical(\s|$)"
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from ``://`` up to ``/``, ``?`` or ``#``. Empty if there is no host."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no path."""
    return _extract_url_part(url, 2)


def address(url: Column | str) -> Column:
    """Normalize a URL to a resource key that starts at ``://`` and has no fragment. Null if there is no host."""
    return _build_address(url, path(url))


def extract_alias_targets(url: Column | str, html: Column | str) -> Column:
    """Extract a page's canonical link and meta refresh targets, resolved against its URL."""
    tags = F.array_remove(F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), "")
    references = F.filter(
        F.transform(tags, _extract_reference), lambda reference: reference != ""
    )
    return F.array_compact(
        F.transform(references, lambda reference: resolve(url, reference))
    )


def resolve(base_url: Column | str, reference: Column) -> Column:
    """Resolve a reference against ``base_url`` to an :func:`address`. Null for opaque URIs such as ``mailto:``."""
    site_root = F.concat(F.lit("://"), host(base_url))
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(path(base_url), "(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    absolute_url = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("/"), F.concat(site_root, reference))
        .when(reference.startswith("?"), F.concat(site_root, path(base_url), reference))
        .when(reference.startswith("#"), address(base_url))
        .otherwise(F.concat(site_root, base_dir, reference))
    )
    return bind(
        absolute_url, lambda url: _build_address(url, _remove_dot_segments(path(url)))
    )


def _build_address(url: Column | str, url_path: Column) -> Column:
    return F.concat(
        F.lit("://"),
        F.nullif(host(url), F.lit("")),
        url_path,
        _extract_url_part(url, 3),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _extract_reference(tag: Column) -> Column:
    is_link = tag.ilike("link%")
    is_canonical = is_link & _extract_attribute(tag, "rel").rlike(_CANONICAL_PATTERN)
    is_refresh = ~is_link & (
        F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    reference = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    return F.btrim(F.replace(reference, F.lit("&amp;"), F.lit("&")), F.lit(" \t\r\n"))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _remove_dot_segments(url_path: Column) -> Column:
    """Normalize a path by resolving its ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(url_path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
