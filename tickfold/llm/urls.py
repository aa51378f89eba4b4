"""Host extraction and URL canonicalization. Both return null for anything but an HTTP(S) URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
)

_URL_PATTERN = (
    r"(?i)^(https?)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)(?::(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)
# Tracking parameters identify the traffic source rather than the requested resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid)(=|$)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(trim(url), _URL_PATTERN, group)


def host(url: Column | str) -> Column:
    """Return the URL's host in lowercase."""
    return nullif(lower(_extract_url_part(url, _HOST)), lit(""))


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to the form web archives use for matching.

    Strips the scheme, credentials, ``www.``, default port, fragment and tracking parameters,
    lowercases the host and sorts the query parameters. The path is preserved.
    """
    hostname = regexp_replace(host(url), r"^www\.|\.$", "")
    scheme_port = concat(
        lower(_extract_url_part(url, _SCHEME)), lit(":"), _extract_url_part(url, _PORT)
    )
    port = regexp_replace(scheme_port, r"^(http:80$|https:443$|\w+:$|\w+)", "")
    path = regexp_replace(_extract_url_part(url, _PATH), "^$", "/")
    parameters = F.filter(
        split(_extract_url_part(url, _QUERY), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return concat(hostname, port, path, query)
