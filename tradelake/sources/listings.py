"""Extract monthly download links from saved copies of the publishers' listing pages."""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.periods import MONTH_PATTERN, parse_period
from tradelake.functions.text import extract_label
from tradelake.functions.urls import to_absolute_url, extract_document_id
from tradelake.vocabulary import MONTH_ABBREVIATIONS

# The substring that identifies port report URLs, and the file name prefix of crop workbooks.
REPORT_MARKER = "doc_codesp_pdf_site.asp?id="
WORKBOOK_STEM = "previsao_de_safra-por_produto"

# HTML token patterns. Quantifiers are possessive to prevent catastrophic backtracking.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = r"<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"
_MARKUP = rf"{_COMMENT}|{_SCRIPT}|<[a-z/!?]{_ATTRIBUTES}>?"
_TEXT = r"(?:[^<]++|<(?![a-z/!?]))++"

# An anchor ends at its closing tag or the next anchor. A year may be encoded as numeric entities.
_ANCHOR = rf"<a\s{_ATTRIBUTES}>(?:(?!</a\s*>|<a[\s>])(?:{_MARKUP}|{_TEXT}))*+"
_YEAR_CANDIDATE = r"[0-9&#;xa-f]{4,}+(?=<[a-z/!?]|\z)"
# Consumes one token at a time and captures in a lookahead, so a year inside an anchor is still matched.
_ANCHOR_OR_YEAR = rf"(?is)(?=({_ANCHOR}|{_YEAR_CANDIDATE})?)(?:{_MARKUP}|{_TEXT})"

_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href\s*=)[^\s=>]++(?:\s*=\s*{_VALUE})?"
_HREF = rf"(?is)\A<a(?:{_OTHER_ATTRIBUTE})*+\s*href\s*=\s*({_VALUE})"

_CHAR_REFERENCE = r"(?i)\A&(#[0-9]+;?|#x[0-9a-f]+;?|[a-z0-9]+[;=]?)"
_NUMERIC_REFERENCE = r"(?i)\A#(?:([0-9]+)|x0*([0-9a-f]{1,6}));?\z"
# Legacy entities that are valid without a trailing semicolon.
_LEGACY_ENTITY = rf"\A&({'|'.join(name for name in html5 if not name.endswith(';'))})"


def extract_report_links(
    pages_df: DataFrame, url_marker: str = REPORT_MARKER
) -> DataFrame:
    """Return the first port report link for each page and month.

    Reports are listed as anchors labeled 'jan' to 'dez', following a text node that contains only a year.
    Anchors inside HTML comments or before the first year are ignored.
    """
    matches = F.array_remove(
        F.regexp_extract_all("html", F.lit(_ANCHOR_OR_YEAR), 1), ""
    )
    tokens_df = pages_df.select(
        "page_id", "url", F.posexplode(matches).alias("position", "markup")
    )
    markup = F.col("markup")
    quoted_href = F.regexp_extract(markup, _HREF, 1)
    parsed_df = tokens_df.select(
        "page_id",
        "url",
        "position",
        markup.startswith("<").alias("is_anchor"),
        _unescape(
            F.regexp_replace(quoted_href, r"""(?s)\A(["'])(.*)\1\z""", "$2"),
            in_attribute=True,
        ).alias("href"),
        _unescape(F.regexp_replace(markup, f"(?is){_MARKUP}", "")).alias("text"),
    )
    year = F.when(
        ~F.col("is_anchor") & F.col("text").rlike(r"\A20[0-9]{2}\z"), F.col("text")
    )
    preceding_year = F.last(year, ignorenulls=True).over(
        Window.partitionBy("page_id").orderBy("position")
    )
    month = F.lower(extract_label(F.col("text"), MONTH_ABBREVIATIONS))
    candidates_df = parsed_df.withColumn(
        "period", parse_period(preceding_year, month)
    ).filter(F.col("href").contains(url_marker))
    links_df = _first_link_per_month(candidates_df, F.col("href"), "report_url")
    return links_df.withColumn("report_id", extract_document_id(F.col("report_url")))


def extract_workbook_links(pages_df: DataFrame, stem: str = WORKBOOK_STEM) -> DataFrame:
    """Return the first crop workbook link for each page and month, found anywhere in the markup."""
    delimiters = r"""\p{IsWhite_Space}"'<>"""
    name_pattern = rf"{re.escape(stem)}-({MONTH_PATTERN})-([0-9]{{4}})\.xlsx"
    # Each run of URL characters is tried only once, from its earliest possible start, which keeps matching
    # linear on pages with long inline data.
    url_pattern = rf"(?i)(?<![^{delimiters}])(?>[^{delimiters}]*?(?=https?://|/))([^{delimiters}]+{name_pattern})"
    url_matches = F.posexplode_outer(
        F.regexp_extract_all("html", F.lit(url_pattern), 1)
    ).alias("run_no", "run")
    file_names = F.array_distinct(
        F.regexp_extract_all("run", F.lit(f"(?i){name_pattern}"), 0)
    )
    exploded_names = F.posexplode(file_names).alias("name_no", "name")
    month, year = (
        F.regexp_extract("name", f"(?i){name_pattern}", group) for group in (1, 2)
    )
    candidates_df = (
        pages_df.select("page_id", "url", url_matches)
        .select("*", exploded_names)
        .withColumns(
            {
                "period": parse_period(year, F.lower(month)),
                "position": F.struct("run_no", "name_no"),
            }
        )
    )
    return _first_link_per_month(
        candidates_df,
        F.left("run", F.position("name", "run") + F.length("name") - 1),
        "workbook_url",
    )


def _first_link_per_month(
    links_df: DataFrame, link: Column, output_col: str
) -> DataFrame:
    first_url = F.min_by(to_absolute_url(link, F.col("url")), "position")
    return (
        links_df.filter(F.col("period").isNotNull())
        .groupBy("page_id", "period")
        .agg(first_url.alias(output_col))
    )


def _unescape(text: Column, *, in_attribute: bool = False) -> Column:
    """Decode numeric and HTML5 named character references."""
    entities = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")

    def decode_segment(segment: Column) -> Column:
        def replace_reference(reference: Column, character: Column) -> Column:
            return F.concat(character, F.substr(segment, F.length(reference) + 2))

        reference, legacy_entity = (
            F.regexp_extract(segment, pattern, 1)
            for pattern in (_CHAR_REFERENCE, _LEGACY_ENTITY)
        )
        candidates = [
            replace_reference(
                reference,
                F.coalesce(_decode_numeric_reference(reference), entities[reference]),
            )
        ]
        # In a URL, '&copy=1' and '&region' are query parameters, even though they start with legacy entity names.
        if not in_attribute:
            candidates.append(replace_reference(legacy_entity, entities[legacy_entity]))
        return F.when(reference != "", F.coalesce(*candidates, segment)).otherwise(
            segment
        )

    return F.when(
        text.contains("&"),
        F.array_join(F.transform(F.split(text, "(?=&)"), decode_segment), ""),
    ).otherwise(text)


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric reference such as '#38;' or '#x26'. Returns null for anything else."""
    decimal, hexadecimal = (
        F.regexp_extract(reference, _NUMERIC_REFERENCE, group) for group in (1, 2)
    )
    code_point = F.coalesce(
        decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
