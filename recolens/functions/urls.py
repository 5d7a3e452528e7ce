"""URL parts with the semantics the share jobs rely on.

* The host is taken as written (case kept, no port or user info); it is
  NULL when the URL is missing, relative, or not a valid URI (a space, a bad
  percent escape, an empty authority).
* A query parameter is the value of the first ``name=value`` pair whose name
  is exactly ``name``, percent-decoded once. An empty value gives ''. A
  parameter given without '=', only in the fragment, or in an invalid URI
  gives NULL. A relative but valid URI keeps its parameters.

Spark's ``try_parse_url`` parses with ``java.net.URI`` and returns NULL
instead of failing on invalid input; ``try_url_decode`` does the same for
bad escapes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NAME = re.compile(r"^[A-Za-z0-9_.~-]+$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    """Host part of a URL, or NULL when it has none or is invalid.

    The parser leaves HOST empty for names that DNS would refuse, such as one
    with an underscore; the authority part still holds them.
    """
    authority = F.try_parse_url(_col(url), F.lit("AUTHORITY"))
    written = F.regexp_extract(authority, r"^(?:[^@]*@)?([^@:\[\]]+)(?::[0-9]*)?$", 1)
    return F.coalesce(F.try_parse_url(_col(url), F.lit("HOST")), F.when(written != "", written))


def url_param(url, name: str) -> Column:
    """First value of query parameter ``name``, percent-decoded once.

    ``parse_url`` matches the key as a regular expression, so only plain
    parameter names are accepted, and they are quoted before use.
    """
    if not _PLAIN_NAME.match(name):
        raise ValueError(f"unsupported query parameter name: {name!r}")
    key = "\\Q" + name + "\\E"
    value = F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(key))
    return F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))  # only forms read '+' as a space
