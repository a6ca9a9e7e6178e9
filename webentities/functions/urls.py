"""Extract hosts from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, try_parse_url


def url_host(url: Column | str) -> Column:
    """Return a URL's host per RFC 2396 and 2732, preserving case and excluding user info and port.

    Returns null if the URL is missing, is malformed or has no valid host.
    """
    # Spark's parser deviates from the RFCs in two ways: it rejects ports beyond 32 bits and accepts IPv6 zone ids.
    port_truncated_url = regexp_replace(url, "(:[0-9]{9})[0-9]+", "$1")
    return regexp_substr(
        try_parse_url(port_truncated_url, lit("HOST")), lit(r"\A[^%]+\z")
    )
