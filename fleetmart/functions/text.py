"""Column expressions for host IDs, URLs and HTTP status codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
)

API_PREFIX = "/api/"


def masked_host_id(host_id: Column) -> Column:
    """Mask all but the second and third characters of an ID: ``H01234`` becomes ``H01***``."""
    return concat(lit("H"), substring(host_id, 2, 2), lit("***"))


def normalize_identifier(identifier: Column) -> Column:
    """Trim spaces and lowercase ASCII letters so that host names and addresses can be compared."""
    return translate(trim(identifier), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)


def url_route(url: Column) -> Column:
    """Return the URL path with every all-digit segment replaced by ``{id}``."""
    return regexp_replace(url_path(url), r"(?<=/)\d++(?=/|\z)", "{id}")


def is_server_error(status: Column) -> Column:
    """Return whether an HTTP status is 500 or above, which counts against availability."""
    return status >= 500


def is_not_found(status: Column) -> Column:
    """Return whether an HTTP status is 404 Not Found."""
    return status == 404
