"""Column expressions that extract language signals from a page's HTML and URL. Null input returns null."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches comments, elements that contain no body text, and all remaining tags.
_NON_TEXT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)(?:\s[^<>]*+)?(?<!/)>.*?(?:</\1\s*>|\z)|<[^<>]*+>"
_CHAR_REFERENCE_PATTERN = re.compile(r"&#?\w{1,32};?")
_ROOT_LANGUAGE_PATTERN = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta(?=\s)(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""


def _extract_first_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(text, pattern, 1)), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's body text and decode its HTML character references."""

    @F.arrow_udf("string")
    def unescape_html(texts: pa.Array) -> pa.Array:
        strings = (
            None if text is None else text.decode(errors="replace")
            for text in texts.to_pylist()
        )
        return pa.array(
            (
                text
                and _CHAR_REFERENCE_PATTERN.sub(lambda match: unescape(match[0]), text)
                for text in strings
            ),
            pa.string(),
        )

    return unescape_html(F.regexp_replace(html, _NON_TEXT_PATTERN, " ").cast("binary"))


def extract_declared_language(html: Column) -> Column:
    """Extract the language code, without region, from the root element or else a Content-Language meta tag."""
    return F.coalesce(
        _extract_first_group(html, _ROOT_LANGUAGE_PATTERN),
        _extract_first_group(html, _META_LANGUAGE_PATTERN),
    )


def extract_host(url: Column) -> Column:
    """Extract the lowercased hostname from a URL."""
    return _extract_first_group(
        url, r"^\s*(?:[^:/?#]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain: the host's last two labels, or three for suffixes such as co.uk."""
    return _extract_first_group(
        host,
        r"(?:^|\.)([^.]++(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]++)?)$",
    )


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, or null if the host has only one label."""
    return _extract_first_group(host, r"\.([^.]++)$")
