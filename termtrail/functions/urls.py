"""URL parsing and normalization.

Clicked URLs are often malformed, so these functions accept any string. By contrast, ``parse_url``
returns null for ``a.test/x``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail.functions.text import lower_case

# An optional scheme, up to two slashes, then the host: everything before the next "/", "?" or "#".
HOST_PATTERN = r"^(?:[^:/?#]+:)?/{0,2}([^/?#]*)"
SECTION_PATTERN = HOST_PATTERN + r"(?:/([^/?#]*))?"


def extract_host(url: Column | str) -> Column:
    """Extract the raw host, preserving case, user info and port. The result may be empty."""
    return F.regexp_extract(url, HOST_PATTERN, 1)


def extract_section(url: Column | str) -> Column:
    """Extract the first path segment, or an empty string if there is none."""
    return F.regexp_extract(url, SECTION_PATTERN, 2)


def strip_fragment(url: Column | str) -> Column:
    """Remove the fragment from a URL."""
    return F.substring_index(url, "#", 1)


def normalize_host(host: Column | str) -> Column:
    """Lowercase a host and strip any user info, port, trailing dot and leading ``www.``."""
    without_user = F.substring_index(lower_case(host), "@", -1)
    hostname = F.regexp_replace(without_user, r"\.?(?::[0-9]*)?\z", "")
    return F.regexp_replace(hostname, r"^www\.", "")
