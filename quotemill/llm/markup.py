"""Column expressions for parsing a web page's HTML and URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)

# Matches text and tags up to the next opening or closing tag of the same boilerplate element.
_BOILERPLATE_BODY = r"(?:[^<]++|<(?!/?\2[\s>]))*+"
# Matches comments and script/style/template elements, to the end of input if unclosed. Boilerplate
# elements match only with an explicit end tag, since a parent's end tag can also close them. Then
# matches any other tag, and numeric character references too long to be a valid code point.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|template)(?=[\s>]).*?(?:</\1\s*>|\z)"
    rf"|<(nav|aside|footer)(?=[\s>]){_BOILERPLATE_BODY}"
    rf"(?:<\2(?=[\s>]){_BOILERPLATE_BODY}</\2\s*>{_BOILERPLATE_BODY})*+</\2\s*>"
    r"|</?[a-z!?][^<>]*+>"
    r"|&#\d{8,}+"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Matches the registrable domain. Many countries use a two-label suffix, as in example.co.uk.
_SITE_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.\d][^.]*+))$"
)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def visible_text(html: Column) -> Column:
    """Replace markup and boilerplate with spaces. Character references are not decoded."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as `pt-BR`; null if the tag is invalid."""
    return _extract_or_null(lower(tag), r"^\s*([a-z]{2,3})(?![a-z0-9])")


def declared_language(html: Column) -> Column:
    """Extract the language declared on `<html>`, falling back to `<meta>`; null if there is none."""
    return coalesce(
        *(language_code(regexp_extract(html, p, 1)) for p in _LANG_DECLARATION_PATTERNS)
    )


def address_parts(url: Column) -> Column:
    """Parse a URL into a struct of `host`, `site` and `suffix`, all null if it has no host.

    For an IP address or single-label host, `site` equals `host` and `suffix` is empty.
    """
    host = _extract_or_null(lower(url), _HOST_PATTERN)
    return struct(
        host.alias("host"),
        coalesce(_extract_or_null(host, _SITE_PATTERN), host).alias("site"),
        regexp_extract(host, r"\.([^.\d][^.]*+)$", 1).alias("suffix"),
    )
