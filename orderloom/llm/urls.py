"""Column expressions for URL parsing and canonicalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that track the traffic source and don't identify the page.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]*|ref|gclid|fbclid|msclkid)(=|$)"

# Percent-encoded letters, digits, "-", ".", "_" and "~", which are equivalent to their decoded forms (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL to its host, path and sorted query, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, repeated and trailing slashes, tracking
    parameters and the fragment. Normalizes percent-encoding and resolves ``.`` and ``..`` segments, so
    that neither can be used to obfuscate a URL.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = _normalize_path(_normalize_percent_encoding(extract_path(url)))
    params = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        escape = substring(chunk, 1, 3)
        rest = substr(chunk, lit(4))
        character = unhex(substring(chunk, 2, 2)).cast("string")
        decoded = when(chunk.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(character, rest))
        return decoded.when(
            chunk.rlike(r"^%\p{XDigit}{2}"), concat(upper(escape), rest)
        ).otherwise(chunk)

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _normalize_path(path: Column) -> Column:
    """Remove empty and dot segments. Scans right to left, dropping one parent segment for each ``..``."""

    def make_state(skip_count: Column, tail: Column) -> Column:
        return struct(skip_count.alias("to_cancel"), tail.alias("tail"))

    def prepend_segment(acc: Column, segment: Column) -> Column:
        skip_count, tail = acc["to_cancel"], acc["tail"]
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(skip_count + 1, tail))
            .when(skip_count > 0, make_state(skip_count - 1, tail))
            .otherwise(make_state(skip_count, concat(lit("/"), segment, tail)))
        )

    return aggregate(
        reverse(split(path, "/")), make_state(lit(0), lit("")), prepend_segment
    )["tail"]


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
