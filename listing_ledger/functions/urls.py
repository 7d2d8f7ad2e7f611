"""Column functions for rewriting and resolving URLs and extracting names from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from listing_ledger.functions.arrays import let
from listing_ledger.functions.text import empty_to_null, first_capture, strip_right

DEVELOPER_BASE_URL = "https://stats.example/dev/"

# Scheme, authority, path, query and fragment per RFC 3986, appendix B. Each group includes its delimiter, so a
# missing component (the empty string) can be distinguished from an empty one.
_URI_PARTS = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(#.*)?"
)
_VALID_AUTHORITY = r"\A[^\[\]]*+(?:\[[0-9A-Fa-f:.]++\](?::\d*+)?)?\z"


def developer_url(store_url: Column, base_url: str = DEVELOPER_BASE_URL) -> Column:
    """Build a developer's statistics page URL from a store URL, or null if its query string has no ``=``.

    The developer name is the text between the query's first and second ``=`` and is not URL-decoded, so
    ``?id=Acme&hl=en`` yields ``Acme&hl``.
    """
    name = first_capture(store_url, r"\A[^?#]*+\?[^=#]*+=([^=#]*)")
    return concat(lit(base_url), strip_right(name), lit("/"))


def developer_slug(url: Column) -> Column:
    """Extract a developer's slug: the second-to-last segment of the page URL, with encoded spaces removed."""
    segment = try_element_at(split(url, "/"), lit(-2))
    return replace(replace(segment, lit("+")), lit("%20"))


def app_name_from_url(url: Column) -> Column:
    """Extract the history tables' app name: everything after the last ``/``, which may be empty or include a query."""
    return substring_index(url, "/", -1)


def linked_app(url: Column) -> Column:
    """Extract the linked app's name from the last segment of the URL path, or null if that segment is empty."""
    path = substring_index(substring_index(url, "#", 1), "?", 1)
    return empty_to_null(app_name_from_url(path))


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986, lowercasing the scheme and normalizing nothing else.

    Return null if either is null, neither has a scheme, or the host's brackets are malformed.
    """
    parts = array(*_split_uri(base)[:4], *_split_uri(btrim(href, lit("\t\n\f\r "))))
    return when(base.isNotNull(), let(parts, _resolve_uri))


def _resolve_uri(parts: Column) -> Column:
    (
        base_scheme,
        base_authority,
        base_path,
        base_query,
        scheme,
        authority,
        path,
        query,
        fragment,
    ) = (parts[index] for index in range(9))
    overrides_base = concat(scheme, authority) != ""
    authority = when(overrides_base, authority).otherwise(base_authority)
    base_dir = when(base_path == "", "/").otherwise(
        regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    merged_path = when(overrides_base | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    base_path_with_query = concat(base_path, coalesce(empty_to_null(query), base_query))
    target = concat(
        lower(coalesce(empty_to_null(scheme), empty_to_null(base_scheme))),
        authority,
        when(
            overrides_base | (path != ""),
            concat(_remove_dot_segments(merged_path), query),
        ).otherwise(base_path_with_query),
        fragment,
    )
    return when(authority.rlike(_VALID_AUTHORITY), target)


def _split_uri(uri: Column) -> list[Column]:
    return [regexp_extract(uri, _URI_PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    padded_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    return when(
        path.contains("/."),
        aggregate(split(padded_path, "(?=/)"), lit(""), apply_segment),
    ).otherwise(path)
