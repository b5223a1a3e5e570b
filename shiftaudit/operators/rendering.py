"""Per-tenant export documents of the employee report: JSON envelope, HTML table, column widths.

The envelope and the HTML page are one document per tenant by definition, so
their rows are gathered per tenant; a tenant's report is bounded by its
stores x employees.  The width profile needs no gathering: it is one
aggregate per (tenant, column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPORT_FIELDS = ["rm", "dm", "sm", "store_name", "employeename", "netcamerahours", "monitordays", "totaldays"]
WIDTH_CAP = 50
WIDTH_PADDING = 2


def tenant_names(hub_companies: DataFrame) -> DataFrame:
    """Name of each company id from its hub A row when present, else hub B (may be null)."""
    return hub_companies.groupBy("companyid").agg(F.min_by("companyname", "hub").alias("client_name"))


def envelopes(report: DataFrame, hub_companies: DataFrame) -> DataFrame:
    """One export document per tenant holding its employee report rows, in an order that reruns repeat."""
    names = tenant_names(hub_companies).withColumnRenamed("companyid", "company_id")
    docs = report.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sort_array(F.collect_list(F.struct(*EXPORT_FIELDS))).alias("data"))
    return docs.join(names, "company_id", "left").select(
        "company_id", "client_name", F.current_timestamp().alias("generated_at"), "record_count", "data")


def html_escape(c: Column) -> Column:
    """Escape &, <, >, \" and ' for HTML text; null becomes empty."""
    out = F.coalesce(c.cast("string"), F.lit(""))
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def render_html(docs: DataFrame) -> DataFrame:
    """An HTML document per tenant: client name, row count and one report table."""
    header = "<tr>" + "".join(f"<th>{f}</th>" for f in EXPORT_FIELDS) + "</tr>"

    def row(r: Column) -> Column:
        return F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), html_escape(r[f]), F.lit("</td>")) for f in EXPORT_FIELDS],
                        F.lit("</tr>"))

    body = F.array_join(F.transform("data", row), "")
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>"), html_escape(F.col("client_name")),
        F.lit("</title></head><body><h1>"), html_escape(F.col("client_name")), F.lit("</h1><p>Rows: "),
        F.col("record_count").cast("string"), F.lit("</p><table id=\"rptGrid\">"), F.lit(header), body,
        F.lit("</table></body></html>"))
    return docs.select("company_id", "client_name", F.col("record_count").alias("row_count"), html.alias("html"))


def plain_number(c: Column) -> Column:
    """Shortest plain decimal text: 12.50 -> 12.5, 40.00 -> 40."""
    text = c.cast("string")
    return F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), "[.]$", "")).otherwise(text)


def width_profile(report: DataFrame) -> DataFrame:
    """Display width per (tenant, exported column), capped."""
    texts = {
        f: (plain_number(F.col(f)) if f == "netcamerahours" else F.col(f).cast("string")) for f in EXPORT_FIELDS
    }
    lengths = report.select("company_id", *[F.length(F.coalesce(t, F.lit(""))).alias(f) for f, t in texts.items()])
    longest = lengths.groupBy("company_id").agg(*[F.max(f).alias(f) for f in EXPORT_FIELDS])
    stacked = longest.select("company_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).alias("longest")) for f in EXPORT_FIELDS])).alias("c"))
    width = F.least(F.lit(WIDTH_CAP), F.greatest(F.length(F.col("c.column_name")), F.col("c.longest")) + WIDTH_PADDING)
    return stacked.select("company_id", F.col("c.column_name").alias("column_name"), width.cast("int").alias("width"))
