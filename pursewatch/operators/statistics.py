"""Build the nested statistics document used by reports and briefings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from pursewatch.operators import findings, reports
from pursewatch.operators.anomalies import (
    DEFAULT_LIMITS,
    AnomalyLimits,
    concentration_findings,
    detect_payment_anomalies,
)
from pursewatch.primitives.grouping import roll_up
from pursewatch.primitives.joins import with_scalars
from pursewatch.primitives.storage import (
    materialise,
    materialise_if_expensive,
    run_concurrently,
)
from pursewatch.schemas import ANOMALIES_SCHEMA, ANOMALY_COLUMNS
from pursewatch.sources.tables import create_literal_table

SECTIONS = (
    "overview",
    "amount_distribution",
    "top_departments",
    "top_categories",
    "top_suppliers",
    "monthly_trends",
    "classification",
    "anomalies",
)

# Maps each count list in the document to (breakdown dimension, output field name for its value).
_ANOMALY_BREAKDOWNS = {
    "by_type": ("type", "anomaly_type"),
    "by_severity": ("severity", "severity"),
    "by_department": ("department", "department"),
}


def compute_aggregates_and_anomalies(
    classified: DataFrame,
    thresholds: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    **extra_aggs: str,
) -> tuple[reports.LedgerAggregates, DataFrame]:
    """Compute ledger aggregates and anomalies, sharing one group-by on department and supplier."""
    digest, payment_anomalies = run_concurrently(
        classified.sparkSession,
        lambda: reports.compute_ledger_aggregates(
            classified, with_cells=True, **extra_aggs
        ),
        lambda: materialise(detect_payment_anomalies(classified, thresholds, limits)),
    )
    supplier_anomalies = concentration_findings(digest.per_supplier, limits).select(
        *ANOMALY_COLUMNS
    )
    return digest, payment_anomalies.union(supplier_anomalies)


def build_document(
    classified: DataFrame,
    anomalies: DataFrame | None = None,
    limit: int = reports.DEFAULT_TOP_N,
    digest: reports.LedgerAggregates | None = None,
) -> DataFrame:
    """Return a single row with one column per section. Raise ValueError if there are no payments.

    All sections except anomalies come from the ledger aggregates in ``digest``, which must include
    ``cells`` and is computed if omitted. If ``anomalies`` is omitted, zero anomalies are reported.
    """
    if classified.select("date").isEmpty():
        raise ValueError("There are no payments to summarise.")
    spark = classified.sparkSession
    digest = digest or reports.compute_ledger_aggregates(classified, with_cells=True)
    anomaly_rows = (
        create_literal_table(spark, [], ANOMALIES_SCHEMA)
        if anomalies is None
        else anomalies
    )
    ledger_sections, cell_sections, anomaly_section = run_concurrently(
        spark,
        lambda: _build_ledger_sections(digest, limit),
        lambda: _build_cell_sections(digest.cells, limit),
        lambda: _as_scalar_struct(
            _build_anomaly_section(materialise_if_expensive(anomaly_rows), limit)
        ),
    )
    sections = {**ledger_sections, **cell_sections, "anomalies": anomaly_section}
    return spark.range(1, numPartitions=1).select(
        [sections[name].alias(name) for name in SECTIONS]
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one row per non-null leaf field, with a path such as 'top_suppliers.0.spend'."""
    arrays = (
        _flatten_sql(f"'{field.name}'", field.name, field.dataType)
        for field in documents.schema
    )
    return documents.selectExpr(f"inline(concat({', '.join(arrays)}))").filter(
        "text_value IS NOT NULL OR number_value IS NOT NULL"
    )


def _build_ledger_sections(
    digest: reports.LedgerAggregates, limit: int
) -> dict[str, Column]:
    overview = reports.overview(digest).selectExpr(
        "struct(start_date AS start, end_date AS end) AS date_range",
        "* EXCEPT (start_date, end_date)",
    )
    supplier_totals = roll_up(digest.per_supplier, "supplier")
    return {
        "overview": _as_scalar_struct(overview),
        "amount_distribution": _as_scalar_struct(digest.distribution),
        "top_departments": _as_ranked_array(
            reports.top_departments(digest.per_supplier, limit)
        ),
        "top_suppliers": _as_ranked_array(
            reports.top_by_spend(supplier_totals, "supplier", limit)
        ),
    }


def _build_cell_sections(cells: DataFrame, limit: int) -> dict[str, Column]:
    category_totals = roll_up(cells, "category")
    return {
        "top_categories": _as_ranked_array(
            reports.top_by_spend(category_totals, "category", limit)
        ),
        "monthly_trends": _as_ranked_array(
            reports.monthly_trends(roll_up(cells, "month_no"))
        ),
        "classification": _as_scalar_struct(reports.compute_uncategorised_rate(cells)),
    }


def _build_anomaly_section(anomalies: DataFrame, limit: int) -> DataFrame:
    """Build anomaly counts, breakdowns and examples. If ``total`` is 0, other fields are null."""
    breakdowns = findings.count_findings_by_dimension(anomalies).selectExpr(
        *(
            _ranked_array_sql(f"value AS {alias}, count", f"breakdown = '{dimension}'")
            + f" AS {name}"
            for name, (dimension, alias) in _ANOMALY_BREAKDOWNS.items()
        )
    )
    section = with_scalars(
        breakdowns, findings.count_findings_by_severity(anomalies)
    ).withColumn("examples", _as_ranked_array(findings.top_anomalies(anomalies, limit)))
    detail_columns = (name for name in section.columns if name != "total")
    return section.selectExpr(
        "total", *(f"IF(total > 0, {name}, NULL) {name}" for name in detail_columns)
    )


def _as_scalar_struct(single_row: DataFrame) -> Column:
    return single_row.selectExpr("struct(*)").scalar()


def _as_ranked_array(ranked: DataFrame) -> Column:
    fields = ", ".join(name for name in ranked.columns if name != "rank")
    return ranked.select(F.expr(_ranked_array_sql(fields))).scalar()


def _ranked_array_sql(fields: str, condition: str = "true") -> str:
    entries_sql = f"collect_list(struct(rank, struct({fields}) AS entry)) FILTER (WHERE {condition})"
    return f"sort_array({entries_sql}).entry"


def _flatten_sql(path: str, value: str, data_type: DataType) -> str:
    """Build SQL for an array of the leaf fields in ``value``. ``path`` is SQL for its path."""
    if isinstance(data_type, StructType):
        field_exprs = (
            _flatten_sql(
                f"{path} || '.{field.name}'", f"{value}.`{field.name}`", field.dataType
            )
            for field in data_type
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        depth = path.count("||")
        item, index = f"item{depth}", f"place{depth}"
        item_sql = _flatten_sql(
            f"{path} || '.' || {index}", item, data_type.elementType
        )
        return f"flatten(transform(coalesce({value}, array()), ({item}, {index}) -> {item_sql}))"
    text_sql, number_sql = (
        ("NULL", value) if isinstance(data_type, NumericType) else (value, "NULL")
    )
    return (
        f"array(struct({path} AS path, string({text_sql}) AS text_value,"
        f" double({number_sql}) AS number_value))"
    )
