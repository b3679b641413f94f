"""Render chart series as SVG: one page per ticker and one panel per target, in two columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    datediff,
    floor,
    format_string,
    greatest,
    least,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

PANEL_WIDTH, PANEL_HEIGHT = 520, 210
PLOT_WIDTH, PLOT_HEIGHT = 420, 130
HEADING_HEIGHT = 80

_PAGE_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" width="{2 * PANEL_WIDTH}" height="%d"
 font-family="sans-serif" font-size="12">
<rect width="100%%" height="100%%" fill="white"/>
<text x="{PANEL_WIDTH}" y="28" font-size="18" text-anchor="middle">%s: actual and predicted</text>
<g transform="translate({PANEL_WIDTH - 100} 52)" stroke-width="2">
<path d="M0 0h24" stroke="#0072b2"/><text x="30" y="4">Actual</text>
<path d="M100 0h24" stroke="#d55e00" stroke-dasharray="6 3"/><text x="130" y="4">Predicted</text>
</g>
%s
</svg>"""
_PANEL_TEMPLATE = f"""<g class="panel" transform="translate(%d %d)">
<text y="-12" font-weight="bold">%s</text>
<path d="M0 0V{PLOT_HEIGHT}H{PLOT_WIDTH}" fill="none" stroke="#bbb"/>
<g fill="#555" text-anchor="end">
<text x="-6" y="4">%.4g</text><text x="-6" y="{PLOT_HEIGHT + 4}">%.4g</text>
<text y="{PLOT_HEIGHT + 18}" text-anchor="start">%s</text>
<text x="{PLOT_WIDTH}" y="{PLOT_HEIGHT + 18}">%s</text>
</g>
<g fill="none" stroke-width="2" stroke-linejoin="round" stroke-linecap="round">
<polyline points="%s" stroke="#0072b2"/>
<polyline points="%s" stroke="#d55e00" stroke-dasharray="6 3"/>
</g>
</g>"""


def render_chart_pages(series: DataFrame) -> DataFrame:
    """Return `n_panels`, `n_days` and `svg` per ticker. Expects one point per series and day."""
    panel_key = ["ticker", "target_no", "title"]
    value_columns = ["actual", "predicted"]
    panels = (
        series.repartition("ticker")
        .groupBy(*panel_key)
        .agg(
            F.min(least(*value_columns)).alias("low"),
            F.max(greatest(*value_columns)).alias("high"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
            sort_array(collect_list(struct("obs_date", *value_columns))).alias("days"),
        )
    )
    pages = panels.groupBy("ticker").agg(
        count("*").cast("int").alias("n_panels"),
        F.sum(size("days")).alias("n_days"),
        sort_array(collect_list(struct(*panels.columns))).alias("panels"),
    )
    height = HEADING_HEIGHT + PANEL_HEIGHT * ceil(col("n_panels") / 2)
    panels_svg = array_join(transform("panels", _render_panel), "\n")
    svg = format_string(_PAGE_TEMPLATE, height, _escape_xml(col("ticker")), panels_svg)
    return pages.withColumn("svg", svg).drop("panels")


def _render_panel(panel: Column, number: Column) -> Column:
    def normalise(offset: Column, span: Column) -> Column:
        return when(span == 0, 0.5).otherwise(offset / span)

    def format_polyline(name: str) -> Column:
        def format_point(day: Column) -> Column:
            n_days = datediff(panel["last_day"], panel["first_day"])
            x_fraction = normalise(
                datediff(day["obs_date"], panel["first_day"]), n_days
            )
            y_fraction = normalise(
                panel["high"] - day[name], panel["high"] - panel["low"]
            )
            return format_string(
                "%.1f,%.1f", x_fraction * PLOT_WIDTH, y_fraction * PLOT_HEIGHT
            )

        non_null_days = F.filter(panel["days"], lambda day: day[name].isNotNull())
        return array_join(transform(non_null_days, format_point), " ")

    return format_string(
        _PANEL_TEMPLATE,
        number % 2 * PANEL_WIDTH + 80,
        floor(number / 2) * PANEL_HEIGHT + HEADING_HEIGHT + 30,
        _escape_xml(panel["title"]),
        zeroifnull(panel["high"]),
        zeroifnull(panel["low"]),
        panel["first_day"].cast("string"),
        panel["last_day"].cast("string"),
        format_polyline("actual"),
        format_polyline("predicted"),
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        text = replace(text, lit(character), lit(entity))
    return text
