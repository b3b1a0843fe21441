"""Parts of web addresses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_url(url: Column) -> Column:
    """Host and path in one spelling: no scheme, user, default port, leading ``www.``, fragment or closing slash; the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^.*@|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", "")
    return F.concat(F.regexp_replace(host, r"^www\.|\.$", ""), rest)


def covering_entries(url: Column) -> Column:
    """Every domain and path prefix that holds a canonical address, such as ``b.org``, ``a.b.org`` and ``a.b.org/c``, and the address itself with its query string."""
    host = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*", 0), r":\d+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.split(F.regexp_extract(url, r"^[^?]*", 0), "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    return F.array_distinct(F.concat(domains, paths, F.array(url)))
