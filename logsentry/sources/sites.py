"""The site directory: active sites and their management or CRM links.

Each directory page is HTML with one table row per site.  A row names an
active site when its status icon ``<i class="fa fa-circle blink">`` holds a
``<span class="hidden">`` whose text is ``1``.  The row's buttons carry the
links in ``onclick="window.open('...')"``.

The extraction is a Spark job over any number of pages: rows are split out with
``regexp_extract_all`` and exploded, and every test is a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUTTON_CLASS = "btn btn-default btn-xs"
ICON_CLASS = "fa fa-circle blink"
OPEN_CALL = "window.open('"
CLOSE_CALL = "')"

_ROW_RE = r"(?is)<tr\b.*?</tr>"
_ICON_RE = r"""(?is)<i\b[^>]*?\bclass\s*=\s*(["'])(?-i:fa fa-circle blink)\1[^>]*>(.*?)</i>"""
_SPAN_RE = r"""(?is)<span\b[^>]*?\bclass\s*=\s*(["'])(?:[^"']*\s)?hidden(?:\s[^"']*)?\1[^>]*>(.*?)</span>"""
_BUTTON_RE = r"(?is)<button\b[^>]*>.*?</button>"
_TAG_RE = r"(?is)<[^>]*>"
_WS_TRIM = r"^\s+|\s+$"
_AMPERSAND_RE = r"&(?:amp|#0*38|#[xX]0*26);"


def _attribute(tag: Column, name: str) -> Column:
    """Value of an attribute in an opening tag, or null when absent."""
    double = F.regexp_extract(tag, rf'(?is)^<\w+\b[^>]*?\b{name}\s*=\s*"([^"]*)"', 1)
    single = F.regexp_extract(tag, rf"(?is)^<\w+\b[^>]*?\b{name}\s*=\s*'([^']*)'", 1)
    has_double = tag.rlike(rf'(?is)^<\w+\b[^>]*?\b{name}\s*=\s*"')
    has_single = tag.rlike(rf"(?is)^<\w+\b[^>]*?\b{name}\s*=\s*'")
    return F.when(has_double, double).when(has_single, single)


def _character(reference: Column) -> Column:
    """The character that a numeric reference like ``&#039;`` or ``&#x27;`` stands for."""
    digits = F.regexp_extract(reference, r"([0-9A-Fa-f]+);", 1)
    code = F.when(reference.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("bigint")
    return F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode numeric character references, and the named ones used in attributes."""
    numeric = F.array_distinct(F.regexp_extract_all(text, F.lit(r"&#(?:[0-9]{1,6}|[xX][0-9A-Fa-f]{1,5});"), 0))
    # An ampersand comes last, so that what it yields is not decoded again.
    numeric = F.filter(numeric, lambda ref: ~ref.rlike(_AMPERSAND_RE))
    out = F.aggregate(numeric, text, lambda done, ref: F.replace(done, ref, _character(ref)))
    for entity, char in [("&quot;", '"'), ("&apos;", "'"), ("&lt;", "<"), ("&gt;", ">")]:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return F.regexp_replace(out, _AMPERSAND_RE, "&")


def _text(fragment: Column) -> Column:
    """Text content with tags removed and surrounding white space trimmed."""
    return F.regexp_replace(F.regexp_replace(fragment, _TAG_RE, ""), _WS_TRIM, "")


def site_rows(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of every page, with the page id."""
    return pages.select("page_id", F.explode(F.regexp_extract_all("html", F.lit(_ROW_RE), 0)).alias("row"))


def active_site_links(pages: DataFrame, label: str) -> DataFrame:
    """Links of the button labelled ``label`` in rows marked active; one row per link."""
    rows = site_rows(pages)
    icon_inner = F.regexp_extract("row", _ICON_RE, 2)
    has_icon = F.col("row").rlike(_ICON_RE)
    span_text = _text(F.regexp_extract(icon_inner, _SPAN_RE, 2))
    has_span = icon_inner.rlike(_SPAN_RE)
    buttons = F.regexp_extract_all("row", F.lit(_BUTTON_RE), 0)

    def opening(b: Column) -> Column:
        return F.regexp_extract(b, r"(?is)^(<button\b[^>]*>)", 1)

    def matches(b: Column) -> Column:
        inner = F.regexp_extract(b, r"(?is)^<button\b[^>]*>(.*)</button>$", 1)
        return (_attribute(opening(b), "class") == BUTTON_CLASS) & (_text(inner) == label)

    button = F.get(F.filter(buttons, matches), 0)
    onclick = decode_entities(_attribute(opening(button), "onclick"))
    after = F.substring(onclick, F.instr(onclick, OPEN_CALL) + len(OPEN_CALL), F.length(onclick))
    link = F.substring_index(after, CLOSE_CALL, 1)
    active = has_icon & has_span & (span_text == "1")
    found = rows.select(F.when(active & button.isNotNull() & (F.instr(onclick, OPEN_CALL) > 0), link).alias("link"))
    return found.where(F.col("link").isNotNull()).distinct()


def ma_domain(link: Column) -> Column:
    """Management domain: the link with every 'https://' removed."""
    return F.replace(link, F.lit("https://"), F.lit(""))


def crm_domain(link: Column) -> Column:
    """CRM domain: every 'http://' or 'https://' removed, then a final '/console' after one or more slashes."""
    return F.regexp_replace(F.regexp_replace(link, r"https?://", ""), r"/+console$", "")


def active_ma_sites(pages: DataFrame) -> DataFrame:
    links = active_site_links(pages, "MA")
    return links.select("link", ma_domain(F.col("link")).alias("domain"))


def active_crm_sites(pages: DataFrame) -> DataFrame:
    links = active_site_links(pages, "CRM")
    return links.select("link", crm_domain(F.col("link")).alias("domain"))


def active_domains(pages: DataFrame) -> DataFrame:
    """Distinct management domains: the join key for restricting logs to active sites."""
    return active_ma_sites(pages).select("domain").distinct()
