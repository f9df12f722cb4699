"""Column expressions for parsing URLs. Nulls and strings without `://` yield empty components."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

from streamtally.functions.columns import ColumnLike

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Host parts that do not identify the site: credentials, `www.` or `m.`, trailing dot, default port.
_HOST_STRIP_PATTERN = (
    r"(?s)\A(?:.*@)?(?:(?:www|m)\.(?=[^.]+\.[^.:]))?|\.?(?::80|:443|:)?\z"
)
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|fbclid|gclid|msclkid)(?:=|\z)"


def extract_host(url: ColumnLike) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def canonical_url(url: ColumnLike) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Normalizes the host, strips the scheme, trailing slashes, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    base_url = concat(host, rtrim(extract_path(url), lit("/")))
    return when(_part(url, 1) != "", concat_ws("?", base_url, query))


def _part(url: ColumnLike, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))
