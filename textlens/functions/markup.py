"""Render analysed reviews as CSV and HTML."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    when,
)

# Report page templates: the header, one block per review, and the footer.
PAGE_HEADER = """\
<!DOCTYPE html>
<html>
<head>
<title>Text to HTML Conversion</title>
<style>
.black { color: black; }
.lightgreen { color: lightgreen; }
.darkgreen { color: darkgreen; }
.red { color: red; }
</style>
</head>
<body>
"""
REVIEW_BLOCK = """\
<div style="color: {color};">
<h2>Link:</h2>
<a href="{link}">{link}</a>
<p>NamedEntities: {entities}</p>
<p>Sarcasm: {verdict}</p>
</div>
<br/>
"""
PAGE_FOOTER = "</body>\n</html>"

# The ampersand must come first to avoid double-escaping.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def summary_line(
    link: Column,
    color: Column,
    entities: Column,
    verdict: Column,
    for_file: bool = False,
) -> Column:
    """Format one CSV record, quoting fields only when needed and preserving whitespace.

    ``for_file`` also quotes a leading U+FEFF, which a reader would treat as a byte-order mark.
    """
    quoting_pattern = '[,"\r\n]' + (r"|\A\uFEFF" if for_file else "")
    fields = (link, color, entities, verdict)
    return concat_ws(
        ",", *(_format_csv_field(field, quoting_pattern) for field in fields)
    )


def render_review_html(
    link: Column, color: Column, entities: Column, verdict: Column
) -> Column:
    """Render one ``REVIEW_BLOCK``, escaping values to prevent tag or attribute injection."""
    values = {"link": link, "color": color, "entities": entities, "verdict": verdict}
    parts = []
    for literal, name, _, _ in Formatter().parse(REVIEW_BLOCK):
        parts.append(lit(literal))
        if name:
            parts.append(replace_each(null_to_empty(values[name]), _HTML_ESCAPES))
    return concat(*parts)


def render_html_page(blocks: Column) -> Column:
    """Render a complete HTML document from an array of review blocks."""
    return concat(lit(PAGE_HEADER), array_join(blocks, ""), lit(PAGE_FOOTER))


def _format_csv_field(value: Column, quoting_pattern: str) -> Column:
    quoted = concat(lit('"'), replace_each(value, {'"': '""'}), lit('"'))
    return when(value.rlike(quoting_pattern), quoted).otherwise(null_to_empty(value))
