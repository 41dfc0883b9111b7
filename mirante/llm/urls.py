"""Column expressions for parsing URLs. A URL that is null or lacks ``://`` has an empty host and path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    translate,
    when,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|fbclid|gclid)(=|$)"


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, 1), lit("")),
        ASCII_UPPERCASE,
        ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Extract the text between the host and the next ``?`` or ``#``."""
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, 2), lit(""))


def normalize_url(url: Column) -> Column:
    """Strip the URL parts that sites conventionally normalize with a redirect. Return null if there is no host.

    Removes the scheme, user info, a ``www.`` or ``m.`` prefix, a default port, a trailing slash or index file,
    tracking parameters and the fragment.
    """
    host = regexp_replace(
        extract_host(url), r"^([^@]*@)?((www|m)\.(?=.*\.))?|\.?(:80|:443)?$", ""
    )
    path = regexp_replace(extract_path(url), r"/(index\.(html?|php))?$", "")
    parameters = split(regexp_extract(url, URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return when(host != "", concat(host, path, lit("?"), query))
