"""DataFrame operators: lazy functions from DataFrame to DataFrame, and aggregate Columns.

* ``cleaning``  lineage stamps, time parsing, code normalizing, dates, projection
* ``filters``   not-null, positive, allow-list, named expectations, rule failures
* ``dedup``     one row per key, optionally the first in a given order
* ``measures``  distinct counts, exact totals and means, whole-table metrics, violations
* ``checks``    table checks and the quality gate
* ``ranking``   global sort, positions, top-n
* ``sketches``  approximate quantiles and frequent values
"""

from refinery.operators.checks import (
    Check,
    QualityGateError,
    check_control_total,
    check_no_nulls,
    check_no_violations,
    check_not_empty,
    check_unique,
    evaluate_checks,
    quality_gate,
)
from refinery.operators.cleaning import (
    derive_date,
    normalize_codes,
    parse_timestamp,
    project_columns,
    stamp_calculation,
    stamp_ingestion,
)
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.operators.filters import (
    expect_or_drop,
    failed_rules,
    require_allowed,
    require_not_null,
    require_positive,
    rule_failure_counts,
)
from refinery.operators.measures import (
    count_violations,
    group_average,
    group_distinct_count,
    group_total,
    sales_measures,
    table_metrics,
)
from refinery.operators.ranking import sort_rows, top_n, with_position
from refinery.operators.sketches import approx_quantiles, frequent_values

__all__ = [
    "Check",
    "QualityGateError",
    "approx_quantiles",
    "check_control_total",
    "check_no_nulls",
    "check_no_violations",
    "check_not_empty",
    "check_unique",
    "count_violations",
    "dedup_by_key",
    "derive_date",
    "evaluate_checks",
    "expect_or_drop",
    "failed_rules",
    "frequent_values",
    "group_average",
    "group_distinct_count",
    "group_total",
    "latest_first",
    "normalize_codes",
    "parse_timestamp",
    "project_columns",
    "quality_gate",
    "require_allowed",
    "require_not_null",
    "require_positive",
    "rule_failure_counts",
    "sales_measures",
    "sort_rows",
    "stamp_calculation",
    "stamp_ingestion",
    "table_metrics",
    "top_n",
    "with_position",
]
