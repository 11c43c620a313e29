"""Referrer parsing."""

from string import ascii_lowercase, ascii_uppercase

from shoptally.functions.sql import text

_HOST_AND_PORT = r"\A[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)*+([^/?#]*+)"
_PORT = r":[0-9]++\z"


def url_host(url: str) -> str:
    """Extract the host, stripping user info and port and lowercasing ASCII letters; null if there is no host.

    Browsers send referrers with spaces and non-ASCII hosts, which ``parse_url`` rejects.
    """
    host = f"regexp_replace(regexp_extract({url}, {text(_HOST_AND_PORT)}), {text(_PORT)}, '')"
    return f"nullif(translate({host}, '{ascii_uppercase}', '{ascii_lowercase}'), '')"
