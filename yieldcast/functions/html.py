"""Extract labelled values from stored HTML pages."""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def span_contents(html: Column | str, css_class: str) -> Column:
    """Extract the inner HTML of every closed ``span`` with ``css_class``, in document order.

    The page is split into tokens that each start with a span tag. Nesting depth is tracked across
    tokens, so spans can nest arbitrarily. The patterns use possessive quantifiers to avoid
    backtracking and stack growth on long or truncated pages.

    Two much cheaper fast paths skip depth tracking. A short regex handles pages whose spans contain
    only text and have no attribute other than a single class. A longer one handles spans with more
    attributes or child tags, provided the spans are well formed and not nested.
    """
    span = "(?i:span)"
    escaped_class = re.escape(css_class)
    class_prefix = r"(?i:class)\s*+=\s*+"
    attr_value = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]++)"""
    other_attr = rf"\s++(?!{class_prefix})[^\s=>]++(?:\s*+=\s*+{attr_value})?"
    class_value = "|".join(
        rf"{q}(?:[^{q}]*?\s)??{escaped_class}(?:\s[^{q}]*+)?{q}" for q in "\"'"
    )
    tag_end = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
    opening_tag = (
        rf"<{span}(?:{other_attr})*+\s++{class_prefix}(?:{class_value}){tag_end}"
    )
    body = rf"(?:[^<]++|<(?!/?{span}[\s>]))*+"
    token_pattern = rf"<(?:/{span}\s*+>|{span}(?=[\s>]){tag_end}){body}"

    def extract_spans(tokens: Column) -> Column:
        def extract_span(token: Column, index: Column) -> Column:
            remaining = F.slice(tokens, index + 1, F.size(tokens))
            is_flat = F.get(tokens, index + 1).startswith("</")
            element = F.when(is_flat, token).otherwise(
                _join_until_closing_tag(remaining)
            )
            inner_html = F.regexp_extract_all(
                element, F.lit(rf"\A{opening_tag}(?s)(.*+)"), 1
            )
            return F.when(token.contains(css_class), inner_html)

        return F.flatten(F.array_compact(F.transform(tokens, extract_span)))

    # Wrap the tokens in a single-element array so they are evaluated once, not per reference.
    slow_path = F.transform(
        F.array(F.regexp_extract_all(html, F.lit(token_pattern), 0)), extract_spans
    )[0]
    # A tag with no markup in its attribute values is unambiguous and ends at its first ">".
    simple_attr = r"""\s++[\w:-]++(?:=(?:"[^"'<=>]*+"|'[^"'<=>]*+'|[\w-]++))?+"""
    not_plain = rf'<{span}(?!(?: class="[\w-]*+")?+>[^<]*+</span>)'
    not_flat = rf"<{span}(?!(?:{simple_attr})*+\s*+>{body}</{span}\s*+>)"
    fast_paths = {
        not_plain: f'<{span} class="{escaped_class}">([^<]*+)',
        not_flat: f"{opening_tag}({body})",
    }
    return F.coalesce(_extract_with_fallback(html, fast_paths), slow_path)


def _extract_with_fallback(html: Column | str, patterns: Mapping[str, str]) -> Column:
    """Return all captures of the first applicable pattern, or null if none applies.

    ``patterns`` maps exclusion regexes to extraction regexes. An extraction regex applies only if
    its exclusion regex is not found in the page.

    Uses a UDF because Python's regex engine skips the text between tags much faster than Java's.
    """
    compiled = [
        [re.compile(pattern.encode()) for pattern in pair] for pair in patterns.items()
    ]

    def parse_page(page: bytes) -> list[bytes] | None:
        for exclusion_re, extraction_re in compiled:
            if not exclusion_re.search(page):
                return extraction_re.findall(page)
        return None

    @F.arrow_udf("array<binary>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        matches = [
            None if page is None else parse_page(page)
            for page in pages.to_numpy(zero_copy_only=False)
        ]
        return pa.array(matches, pa.list_(pages.type))

    html_col = F.col(html) if isinstance(html, str) else html
    return parse_pages(html_col.cast("binary")).cast("array<string>")


def _join_until_closing_tag(tokens: Column) -> Column:
    """Concatenate the tokens before the first token's closing tag, or return null if unclosed."""

    def track_depth(acc: Column, token: Column) -> Column:
        depth = acc[0] + F.when(token.startswith("</"), -1).otherwise(1)
        return F.when((acc[0] == 0) & (acc[1] > 0), acc).otherwise(
            F.array(depth, acc[1] + 1)
        )

    def concat_tokens(acc: Column) -> Column:
        return F.when(acc[0] == 0, F.array_join(F.slice(tokens, 1, acc[1] - 1), ""))

    depth_and_count = F.array(F.lit(0), F.lit(0))
    return F.aggregate(tokens, depth_and_count, track_depth, concat_tokens)


def visible_text(fragment: str) -> str:
    """Strip tags and surrounding whitespace from an HTML fragment."""
    stripped = f"regexp_replace({fragment}, '<[^>]*+>', '')"
    plain_text = f"IF(contains({fragment}, '<'), {stripped}, {fragment})"
    return rf"btrim({plain_text}, ' \t\n\r\u000C')"
