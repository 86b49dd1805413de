"""Star schema releases: validate a candidate before publishing it, or roll back to an earlier release."""

from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from smelthouse.operators.frames import create_small_dataframe
from smelthouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_COLUMNS
from smelthouse.plans.refresh import load_gold
from smelthouse.quality.integrity import check_star
from smelthouse.sources.schemas import Columns
from smelthouse.storage.table import Table, TableNotFoundError
from smelthouse.storage.warehouse import TableReader, Warehouse

MAX_FAILURE_RATE_INCREASE = Decimal("0.05")

_CHECK_RESULTS_TYPE = "map<string,struct<checked_rows:bigint,failed_rows:bigint>>"
DECISION_COLUMNS: Columns = {
    "decision_no": "int",
    "run_id": "string",
    "status": "string",
    "worse_checks": "array<string>",
    "candidate_checks": _CHECK_RESULTS_TYPE,
    "live_checks": _CHECK_RESULTS_TYPE,
}

# Maps each check name to (checked_rows, failed_rows).
CheckResults = dict[str, tuple[int, int]]


@dataclass
class ReleaseDecision:
    """The release outcome of a run: 'published', 'rejected' (see `worse_checks`) or 'restored'."""

    run_id: str
    status: str
    worse_checks: list[str] = field(default_factory=list)
    candidate_checks: CheckResults = field(default_factory=dict)
    live_checks: CheckResults = field(default_factory=dict)


def release_gold(
    warehouse: Warehouse,
    run_id: str,
    *,
    silver: TableReader | None = None,
    tolerated_rise: Decimal = MAX_FAILURE_RATE_INCREASE,
) -> ReleaseDecision:
    """Build a star schema with `load_gold`, validate it before readers can see it, and record the decision.

    The candidate is rejected if any check's failure rate exceeds that of the live release by more than
    `tolerated_rise`. Only regressions block a release: existing failure rates pass, as does the first release.
    """
    decision = ReleaseDecision(run_id, "published")

    def validate_candidate(candidate: TableReader) -> bool:
        decision.candidate_checks = _run_checks(candidate)
        if FACT_SALES in warehouse.live("gold"):
            decision.live_checks = _run_checks(warehouse.reader("gold"))
        for name, live_counts in sorted(decision.live_checks.items()):
            if _failure_rate(*decision.candidate_checks[name]) - _failure_rate(
                *live_counts
            ) > Fraction(tolerated_rise):
                decision.status = "rejected"
                decision.worse_checks.append(name)
        return not decision.worse_checks

    load_gold(warehouse, run_id=run_id, silver=silver, gate=validate_candidate)
    return _record_decision(warehouse, decision)


def restore_release(warehouse: Warehouse, run_id: str) -> ReleaseDecision:
    """Atomically roll back to the star schema published by `run_id`, without rewriting its data."""
    with warehouse.together("gold"):
        for name in GOLD_COLUMNS:
            table = warehouse.table("gold", name)
            version = table.last_version_labelled("run_id", run_id)
            if not all(
                table.files.exists(table.folder(part, version))
                for part in version.folders
            ):
                raise TableNotFoundError(
                    f"the files that run {run_id} wrote to {table.location} have been deleted"
                )
            table.restore(version)
    return _record_decision(warehouse, ReleaseDecision(run_id, "restored"))


def decision_table(warehouse: Warehouse) -> Table:
    """Return the audit table of sequentially numbered release decisions and their check results."""
    return warehouse.table("audit", "release_decisions", DECISION_COLUMNS)


def _run_checks(read_table: TableReader) -> CheckResults:
    results = check_star(
        read_table(DIM_CUSTOMERS), read_table(DIM_PRODUCTS), read_table(FACT_SALES)
    )
    return {
        row.check_name: (row.checked_rows, row.failed_rows) for row in results.collect()
    }


def _failure_rate(checked_rows: int, failed_rows: int) -> Fraction:
    return Fraction(failed_rows, checked_rows or 1)


def _record_decision(
    warehouse: Warehouse, decision: ReleaseDecision
) -> ReleaseDecision:
    table = decision_table(warehouse)
    decision_no = live_version.number + 1 if (live_version := table.version()) else 1
    df = create_small_dataframe(
        warehouse.spark,
        [{"decision_no": decision_no, **vars(decision)}],
        DECISION_COLUMNS,
    )
    table.append(df, str(decision_no))
    return decision
