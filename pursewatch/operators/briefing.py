"""Plain-language briefings, overall and per department, generated from sentence templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pursewatch.functions.dates import month_label
from pursewatch.functions.money import format_one_decimal, percent, pounds
from pursewatch.operators import reports
from pursewatch.operators.findings import amount_desc_order
from pursewatch.primitives.grouping import aggregate, compute_totals
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.ranking import top_per_group
from pursewatch.primitives.storage import materialise_all

# Heading and template per section. Templates take a subject, amount, percent and optional details.
SECTIONS = {
    "months": ("Heaviest months", "Payments in %s came to %s, or %s%% of net spend."),
    "departments": ("Departments", "%s spent %s, or %s%% of net spend."),
    "categories": (
        "Categories",
        "Spending classed as %s came to %s, or %s%% of net spend.",
    ),
    "suppliers": ("Suppliers", "Payments to %s came to %s, or %s%% of net spend."),
    "risks": ("Risks", "A finding on %s concerns %s, or %s%% of net spend: %s."),
}

_SCOPES_EXPR = "explode(array('overall', 'department:' || department)) AS scope"


def lines(
    classified: DataFrame, anomalies: DataFrame, limit: int = reports.DEFAULT_TOP_N
) -> DataFrame:
    """Return one sentence per scope, section and rank, along with its underlying figures."""
    monthly_totals, supplier_totals, top_anomalies = materialise_all(
        classified.sparkSession,
        lambda: reports.compute_monthly_totals(classified, "department", "category"),
        lambda: compute_totals(classified, "department", "supplier"),
        lambda: top_per_group(anomalies, ["department"], amount_desc_order(), limit),
    )
    scoped_totals = monthly_totals.withColumn(
        "month", month_label("month_no")
    ).selectExpr("*", _SCOPES_EXPR)
    subject_spend = (
        scoped_totals.selectExpr(
            "scope",
            """stack(3, 'months', month, 'categories', category, 'departments', department)
               AS (section, subject)""",
            "spend",
        )
        .filter("scope = 'overall' OR section != 'departments'")
        .union(
            supplier_totals.selectExpr(_SCOPES_EXPR, "'suppliers'", "supplier", "spend")
        )
    )
    top_subjects = top_per_group(
        aggregate(subject_spend, ["scope", "section", "subject"], amount="sum(spend)"),
        ["scope", "section"],
        [F.desc("amount"), "subject"],
        limit,
    )
    top_risks = top_per_group(
        top_anomalies.selectExpr("*", _SCOPES_EXPR),
        ["scope"],
        amount_desc_order(),
        limit,
    ).selectExpr(
        "scope",
        "'risks' AS section",
        "rank",
        "supplier AS subject",
        "amount",
        "details",
    )

    scope_spend = aggregate(scoped_totals, ["scope"], scope_spend="sum(spend)")
    entries = join_lookup(
        top_subjects.unionByName(top_risks, allowMissingColumns=True),
        scope_spend,
        ["scope"],
    ).withColumn("pct", percent("amount", "scope_spend"))
    templates = ", ".join(
        f"'{name}', '{template}'" for name, (_, template) in SECTIONS.items()
    )
    fallback_subject = (
        "IF(section = 'departments', 'An unnamed department', 'an unnamed supplier')"
    )
    text = F.printf(
        F.expr(f"map({templates})[section]"),
        F.expr(f"coalesce(nullif(subject, ''), {fallback_subject})"),
        pounds("amount"),
        format_one_decimal("pct"),
        "details",
    ).alias("text")
    return entries.select("scope", "section", "rank", "subject", "amount", "pct", text)


def render_briefings(briefing_lines: DataFrame) -> DataFrame:
    """Render one Markdown ``text`` per scope, collecting its few lines under section headings."""
    section_exprs = (rf"""'## {heading}\n\n' || nullif(array_join(sort_array(
                collect_list(struct(rank, '- ' || text AS line)) FILTER (WHERE section = '{name}')
             ).line, '\n'), '')""" for name, (heading, _) in SECTIONS.items())
    title_expr = "'# Spending briefing: ' || regexp_replace(scope, '^department:', '')"
    return aggregate(
        briefing_lines,
        ["scope"],
        text=rf"concat_ws('\n\n', {title_expr}, {', '.join(section_exprs)})",
    )
