"""Render review reports as self-contained, printable HTML pages. All case and narrative text is escaped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.functions.text import html_escaped
from riskloom.operators.review import NARRATIVE_LISTS, VERSIONS, display_value_expr

_PAGE_TEMPLATE = """<!DOCTYPE html>
<html><head><meta charset="utf-8"><title>%1$s</title><style>
body { font: 11pt/1.45 sans-serif; max-width: 48em; margin: 2em auto; color: #1c2430 }
table { border-collapse: collapse } th, td { border-bottom: 1px solid #ccd; padding: .4em; text-align: left }
tr { break-inside: avoid } aside { border: 2px solid #1c2430; padding: .8em } footer { margin-top: 2em; color: #556 }
</style></head><body>
<h1>%1$s</h1>
<p>Case %2$s &middot; risk score <strong>%3$s</strong></p>
<h2>Summary</h2><p>%4$s</p>
<h2>Policy</h2><p>%5$s</p>
<h2>Factors that raise the score</h2>%6$s
<h2>Factors that lower the score</h2>%7$s
<h2>Limitations</h2><ul>%8$s</ul>
<aside>%9$s</aside>
<footer>%10$s &middot; model %11$s &middot; policy %12$s &middot; catalogue %13$s &middot; prompt %14$s</footer>
</body></html>"""
_TABLE_TEMPLATE = "<table><tr><th>Rank</th><th>Factor</th><th>Value</th><th>Log-odds</th><th>Reading</th></tr>%s</table>"
_ROW_TEMPLATE = "<tr><td>%d</td><td>%s</td><td>%s<br><small>%s</small></td><td>%+.4f</td><td>%s<br><em>%s</em></td></tr>"


def _format_string_expr(template: str, *arg_exprs: str) -> str:
    return f"format_string({literal(template)}, {', '.join(arg_exprs)})"


def _factor_table_expr(factors: str) -> str:
    row_expr = _format_string_expr(
        _ROW_TEMPLATE,
        "f.report_rank",
        html_escaped("coalesce(f.label, f.feature)"),
        html_escaped(display_value_expr("f")),
        html_escaped("f.comparison"),
        "f.shap_value",
        html_escaped("f.explanation"),
        html_escaped("f.contextual_conclusion"),
    )
    table_expr = _format_string_expr(
        _TABLE_TEMPLATE, f"array_join(transform({factors}, f -> {row_expr}), '')"
    )
    return f"IF(size({factors}) = 0, '<p>None.</p>', {table_expr})"


def render_reports(reports: DataFrame) -> DataFrame:
    """Return one row per report with its ``file_name`` and the rendered HTML in ``document``."""
    page_expr = _format_string_expr(
        _PAGE_TEMPLATE,
        html_escaped("report_title"),
        "case_id",
        "format_string('%.3f', risk_score)",
        html_escaped("summary"),
        html_escaped("policy_explanation"),
        *map(_factor_table_expr, NARRATIVE_LISTS),
        f"array_join(transform(limitations, text -> '<li>' || {html_escaped('text')} || '</li>'), '')",
        html_escaped("human_decision_notice"),
        *map(html_escaped, ("report_id", *VERSIONS)),
    )
    return reports.selectExpr(
        "case_id",
        "report_id",
        "report_id || '.html' AS file_name",
        f"{page_expr} AS document",
    )
