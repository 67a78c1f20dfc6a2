"""Required-field, enum and foreign key checks. Invalid records are flagged and never fail a job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import all_matching_labels
from fieldlake.operators.sequences import deduplicate_by_key
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

# Allowed values for each enum column.
VISIT_PURPOSES = ("sales", "collection", "survey", "delivery", "other")
VISIT_OUTCOMES = ("order_placed", "no_order", "follow_up", "no_contact")
VISIT_STATES = ("draft", "open", "done")
TRACKING_MODES = ("Traceable", "Company Site")
DOCUMENT_KINDS = ("order", "delivery", "invoice", "payment")


class ForeignKey(NamedTuple):
    """Every non-null id in the SQL array ``ids`` must exist among the ``parent`` records."""

    problem: str
    ids: str
    parent: str


class Constraints(NamedTuple):
    """A table's primary key, the SQL predicate for each violation, and its foreign keys."""

    key: tuple[str, ...]
    faults: Mapping[str, str]
    references: tuple[ForeignKey, ...]


CONSTRAINTS = {
    "visits": Constraints(
        key=("tenant_id", "visit_id"),
        faults={
            "bad_outcome": f"outcome NOT IN {VISIT_OUTCOMES}",
            "bad_purpose": f"purpose NOT IN {VISIT_PURPOSES}",
            "bad_state": f"state NOT IN {VISIT_STATES}",
            "no_company": "company_id IS NULL",
            "no_partner": "partner_id IS NULL",
        },
        references=(
            ForeignKey("unknown_partner", "array(partner_id)", "partners"),
            ForeignKey(
                "unknown_salesperson", "array(salesperson_employee_id)", "employees"
            ),
        ),
    ),
    "sites": Constraints(
        key=("tenant_id", "site_id"),
        faults={
            "missing_name": "name IS NULL OR name = ''",
            "missing_latitude": "latitude IS NULL",
            "missing_longitude": "longitude IS NULL",
            "missing_radius": "radius IS NULL",
        },
        references=(),
    ),
    "employees": Constraints(
        key=("tenant_id", "employee_id"),
        faults={"bad_traceable_type": f"traceable_type NOT IN {TRACKING_MODES}"},
        references=(
            ForeignKey("unknown_manager", "array(parent_id)", "employees"),
            ForeignKey("unknown_site", "site_ids", "sites"),
        ),
    ),
    "punches": Constraints(
        key=("tenant_id", "punch_id"),
        faults={},
        references=(ForeignKey("unknown_employee", "array(employee_id)", "employees"),),
    ),
    "trade_documents": Constraints(
        key=("tenant_id", "kind", "doc_id"),
        faults={},
        references=(
            ForeignKey("unknown_partner", "array(partner_id)", "partners"),
            ForeignKey(
                "unknown_salesperson", "array(salesperson_employee_id)", "employees"
            ),
            ForeignKey(
                "unknown_collector", "array(collector_employee_id)", "employees"
            ),
            ForeignKey("unknown_order", "array(order_id)", "orders"),
            ForeignKey("unknown_invoice", "invoice_ids", "invoices"),
        ),
    ),
}


def validate_records(
    records: DataFrame, entity: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key and sorted ``problems`` array of each record that violates a constraint.

    ``parents`` maps each referenced entity to a DataFrame with two columns: tenant and id. Only ids
    are shuffled, never full records.
    """
    key, row_checks, foreign_keys = CONSTRAINTS[entity]
    violations = []
    if row_checks:
        violations.append(
            records.select(
                *key, F.explode(all_matching_labels(row_checks)).alias("problem")
            )
        )
    if foreign_keys:
        violations.append(
            _find_dangling_references(records, key, foreign_keys, parents)
        )
    return (
        reduce(DataFrame.unionByName, violations)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set("problem")).alias("problems"))
    )


def get_invalid_records(
    records: DataFrame, violations: DataFrame, entity: str
) -> DataFrame:
    """Return the full records flagged by ``validate_records``, deduplicated, with ``problems``."""
    key = CONSTRAINTS[entity].key
    # A struct join key avoids sharing partitioning with the next step, so Spark can split skew.
    keyed_violations = violations.select(
        F.struct(*key).alias("reported_key"), "problems"
    )
    invalid_records = records.join(
        keyed_violations, F.struct(*key) == F.col("reported_key")
    )
    return deduplicate_by_key(invalid_records, key).select(*records.columns, "problems")


def split_valid_invalid(
    records: DataFrame,
    entity: str,
    parents: Mapping[str, DataFrame],
    existing_tables: Sequence[DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the records not in ``existing_tables`` and split them into valid and invalid.

    Duplicate, existing and invalid keys are found from a narrow projection. If Spark can broadcast
    those keys, all other records avoid a shuffle, including wide columns such as photos and notes.
    """
    key = list(CONSTRAINTS[entity].key)
    key_occurrences = [
        records.select(*key, F.lit(1).alias("copies")),
        validate_records(records, entity, parents),
        *(
            df.select(*key, F.lit(True).alias("stored"))
            for df in existing_tables or [records.limit(0)]
        ),
    ]
    flagged_keys = materialize(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), key_occurrences
        )
        .groupBy(F.struct(*key).alias("exception"))
        .agg(
            F.expr("count(copies) AS copies"),
            F.expr("count(stored) > 0 AS stored"),
            F.expr("flatten(collect_list(problems)) AS problems"),
        )
        .filter("copies > 1 OR copies = 1 AND (stored OR size(problems) > 0)")
    )
    # A struct join key avoids sharing partitioning with the next step, so Spark can split skew.
    join_condition = F.struct(*key) == F.col("exception")
    flagged_records = records.join(flagged_keys.filter("NOT stored"), join_condition)
    flagged_records = materialize(
        deduplicate_by_key(flagged_records, key).select(*records.columns, "problems")
    )
    unflagged_records = records.join(flagged_keys, join_condition, "left_anti")
    valid_records = unflagged_records.unionByName(
        flagged_records.filter("size(problems) = 0").drop("problems")
    )
    return valid_records, flagged_records.filter("size(problems) > 0")


def _find_dangling_references(
    records: DataFrame,
    key: tuple[str, ...],
    foreign_keys: tuple[ForeignKey, ...],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Check all foreign keys in a single anti join."""
    stack_args = ", ".join(
        f"'{problem}', {ids}, '{parent}'" for problem, ids, parent in foreign_keys
    )
    referenced_ids = (
        records.selectExpr(
            *key, f"stack({len(foreign_keys)}, {stack_args}) AS (problem, ids, parent)"
        )
        .select(*key, "problem", "parent", F.explode("ids").alias("id"))
        .filter("id IS NOT NULL")
    )
    parent_dfs = [
        parents[parent].toDF("tenant_id", "id").withColumn("parent", F.lit(parent))
        for parent in sorted({foreign_key.parent for foreign_key in foreign_keys})
    ]
    parent_ids = reduce(DataFrame.unionByName, parent_dfs)
    unmatched = lookup_join(
        referenced_ids, parent_ids, ["tenant_id", "parent", "id"], key, "left_anti"
    )
    return unmatched.select(*key, "problem")
