"""Column expressions for parsing URLs and extracting alias URLs from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts, so that tags inside them are skipped.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column) -> Column:
    """Return the text from the first `://` to `/`, `?` or `#`, A-Z lower-cased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path without query or fragment; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalise a URL to its page key: `://`, host, path and query; null if it has no host."""
    address = concat(
        lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )
    return when(_extract_url_part(url, 1) != "", address)


def extract_alias_urls(html: Column) -> Column:
    """Return the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_reference(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
        )
        raw_url = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_url), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_HEAD_TAGS), 1), "")
    return F.filter(transform(tags, extract_reference), lambda target: target != "")


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against `base` to a normalised address; null if it isn't a web page."""
    origin = concat(lit("://"), extract_host(base))
    base_dir = concat(regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), lit("/"))
    path = regexp_extract(reference, r"^[^?#]*", 0)
    absolute_path = concat(when(path.startswith("/"), "").otherwise(base_dir), path)
    query_and_fragment = substring(reference, length(path) + 1, length(reference))
    return address_of(
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("#"), base)
        .when(reference.startswith("?"), concat(origin, extract_path(base), reference))
        .otherwise(
            concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, greatest(size(stack) - 1, lit(1)))
        pushed = when(segment == ".", stack).otherwise(array_append(stack, segment))
        return when(segment == "..", popped).otherwise(pushed)

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _PARTS, group_index), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s"']+)""", 1)
    return regexp_replace(value, """^["']""", "")
