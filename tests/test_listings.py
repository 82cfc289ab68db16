import re
from datetime import date
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.helpers import FEB, JAN, MAR, rows, run_sql, table
from tradelake.sources.listings import (
    REPORT_MARKER,
    WORKBOOK_STEM,
    extract_report_links,
    extract_workbook_links,
)
from tradelake.sources.queries import port_report_links
from tradelake.vocabulary import MONTH_ABBREVIATIONS


class ReportLinkParser(HTMLParser):
    """Reference implementation of report link extraction using the standard library's HTML parser."""

    def __init__(self):
        super().__init__()
        self.year = None
        self.open = None
        self.anchors = []

    def handle_starttag(self, tag, attributes):
        if tag == "a":
            self.open = {
                "year": self.year,
                "href": dict(attributes).get("href") or "",
                "text": "",
            }
            self.anchors.append(self.open)

    def handle_endtag(self, tag):
        if tag == "a":
            self.open = None

    def handle_data(self, data):
        if re.fullmatch("20[0-9]{2}", data):
            self.year = int(data)
        if self.open:
            self.open["text"] += data


def expected_links(page):
    parser = ReportLinkParser()
    base_url = urlsplit(page["url"])
    links = {}
    parser.feed(page["html"] or "")
    parser.close()
    for anchor in parser.anchors:
        month = anchor["text"].strip().lower()
        href = anchor["href"]
        if anchor["year"] and REPORT_MARKER in href and month in MONTH_ABBREVIATIONS:
            url = (
                "https:"
                if href[:2] == "//"
                else f"{base_url.scheme}://{base_url.netloc}" if href[0] == "/" else ""
            ) + href
            period = date(anchor["year"], MONTH_ABBREVIATIONS.index(month) + 1, 1)
            links.setdefault(
                period, (url, parse_qs(urlsplit(url).query).get("id", ["unknown"])[0])
            )
    return [(page["page_id"], period, *link) for period, link in links.items()]


def test_report_links_match_reference_parser_on_saved_pages(spark, folder):
    pages = run_sql(folder, "FROM listing_pages").to_pylist()
    assert rows(port_report_links(spark, folder)) == sorted(
        link for page in pages for link in expected_links(page)
    )


def test_report_links_match_reference_parser_on_html_edge_cases(spark):
    # The malformed and misleading markup is synthetic test data.
    snippets = [
        None,
        "",
        '<a href="@1">jan</a><h3>2025</h3><a href="@2">fev</a><a href="@3">fev</a>',
        '2025<p> 2024</p><p>2023 </p><p>ano 2022</p><!--2021--><!-- <a href="@1">jan</a> --><a href="@2">jan</a>',
        "<b>20&#50;4</b><A title='a > b' data-href='x' HREF = '//cdn.example@1&amp;v=2'>\n<i>M</i>AR&nbsp;</A>",
        '<a href="/years">2023</a><a hidden href=@7>abr<!-- </a> --></a><a href="@">mai</a><a href="@8">maio</a>',
        '<p>2025</p><a title=" href=\'@1\'" href="/other">jan</a><abbr href="@2">jan</abbr><a href="@3">jan<a>x</a>',
        '<p>2025</p><script>"<b>2020</b><a href=\'@1\'>jan</a>"</script><p>1 < 2024</p><a href="@2&apos;">jan',
        "<p>2025</p>"
        + "<p>long page</p>" * 30_000
        + "x" * 500_000
        + '<a href="@9">dez</a>',
    ]
    pages = [
        dict(
            page_id=page_id,
            url="http://site.example/a/b",
            html=snippet and snippet.replace("@", f"/{REPORT_MARKER}"),
        )
        for page_id, snippet in enumerate(snippets)
    ]
    expected = sorted(link for page in pages for link in expected_links(page))
    assert len(expected) == 8
    assert rows(extract_report_links(table(spark, "listing_pages", *pages))) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<a href="HTTP://x.example/@-JAN-2025.XLSX/view">',
            [(JAN, "HTTP://x.example/@-JAN-2025.XLSX")],
        ),
        (
            "see:(//x.example/a_@-fev-2025.xlsx) or /b/@-fev-2025.xlsx",
            [(FEB, "https://x.example/a_@-fev-2025.xlsx")],
        ),
        (
            "/a" * 200_000 + " <!-- '/@-mar-2025.xlsx' -->",
            [(MAR, "https://site.example/@-mar-2025.xlsx")],
        ),
        ("@-jan-2025.xlsx /a\xa0@-jan-2025.xlsx /@-jan-2025.xls /@-xyz-2025.xlsx", []),
        (
            "http://x/@-jan-2025.xlsx?next=/@-fev-2025.xlsx",
            [
                (JAN, "http://x/@-jan-2025.xlsx"),
                (FEB, "http://x/@-jan-2025.xlsx?next=/@-fev-2025.xlsx"),
            ],
        ),
    ],
    ids=[
        "absolute",
        "first of two",
        "after a long run",
        "look-alikes",
        "two names in one run",
    ],
)
def test_extracts_workbook_links(spark, html, expected):
    page_df = table(
        spark, "listing_pages", dict(page_id=1, html=html.replace("@", WORKBOOK_STEM))
    )
    assert rows(extract_workbook_links(page_df)) == [
        (1, period, url.replace("@", WORKBOOK_STEM)) for period, url in expected
    ]


def test_html5_character_references_are_decoded(spark):
    href = (
        "&sol;"
        + REPORT_MARKER.replace("?", "&quest;").replace("=", "&equals;")
        + "1&copy=2&amp;region"
    )
    page_df = table(
        spark,
        "listing_pages",
        dict(page_id=1, html=f'<h2>2025</h2><a href="{href}">&#x6A;&#97n&nbsp</a>'),
    )
    expected = f"https://site.example/{REPORT_MARKER}1&copy=2&region"
    assert rows(extract_report_links(page_df), "period", "report_url") == [
        (JAN, expected)
    ]
