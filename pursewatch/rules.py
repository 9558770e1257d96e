"""The four rule tables that configure an analysis run, and their consistency checks."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pursewatch import schemas, uk_rules
from pursewatch.sources.tables import Tables, create_literal_table


@dataclass(frozen=True)
class RuleBook:
    """File layouts, the expense type lookup, category keywords and high-payment thresholds."""

    layouts: DataFrame
    lookup: DataFrame
    keywords: DataFrame
    thresholds: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> "RuleBook":
        """Load user-maintained rules from the tables in a data folder."""
        return cls(tables.layouts, tables.lookup, tables.keywords, tables.thresholds)

    @classmethod
    def built_in(cls, spark: SparkSession) -> "RuleBook":
        """Return the built-in rules for files published by HMRC, the Home Office and DfT."""
        layouts = [
            (department, *headers) for department, headers in uk_rules.HEADERS.items()
        ]
        lookup = [
            (department, expense_type, category)
            for department, rules in uk_rules.EXPENSE_TYPES.items()
            for expense_type, category in rules.items()
        ]
        keywords = [
            (keyword, category, priority)
            for priority, (category, category_keywords) in enumerate(
                uk_rules.KEYWORDS.items(), start=1
            )
            for keyword in category_keywords
        ]
        thresholds = [
            (department, Decimal(threshold_gbp), uk_rules.THRESHOLDS_CALCULATED_ON)
            for department, threshold_gbp in uk_rules.THRESHOLDS.items()
        ]
        return cls(
            create_literal_table(spark, layouts, schemas.LAYOUTS_SCHEMA),
            create_literal_table(spark, lookup, schemas.LOOKUP),
            create_literal_table(spark, keywords, schemas.KEYWORDS_SCHEMA),
            create_literal_table(spark, thresholds, schemas.THRESHOLDS_SCHEMA),
        )

    def as_files(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by their file names in a data folder."""
        return {
            "department_layouts.parquet": self.layouts,
            "expense_type_rules.parquet": self.lookup,
            "category_keywords.parquet": self.keywords,
            "payment_thresholds.parquet": self.thresholds,
        }

    def problems(self) -> DataFrame:
        """Return one ``problem`` row for each inconsistency between the tables.

        A lookup category without a keyword is usually a typo. A department without a
        threshold would load, but could never raise a high-payment finding.
        """
        missing_keywords = self.lookup.join(
            self.keywords, "category", "left_anti"
        ).selectExpr(
            "'The lookup category ' || category || ' has no keyword.' AS problem"
        )
        missing_thresholds = self.layouts.join(
            self.thresholds, "department", "left_anti"
        ).selectExpr(
            "'The department ' || department || ' has a layout but no threshold.'"
        )
        return missing_keywords.union(missing_thresholds).distinct()
