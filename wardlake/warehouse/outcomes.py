"""Load outcomes for staged rows.

Each row gets exactly one outcome, in order of precedence: `duplicate` or `rejected` during cleaning; `invalid` if it
violates a constraint; `exists` if it is already in the warehouse; `orphan` if a parent is missing; otherwise
`inserted`. During a load, a null `outcome` means that the row has passed all checks so far.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, when

from wardlake.cleaning.feeds import DUPLICATE, REJECTED
from wardlake.functions.text import first_matching_label
from wardlake.schema import Feed
from wardlake.sources.lineage import RECORD_KEY

INSERTED = "inserted"
EXISTS = "exists"
INVALID = "invalid"
ORPHAN = "orphan"
DECISION_COLUMNS = ["outcome", "rejection_reason", "kept_raw_id"]
ROW_COLUMNS = ["raw_id", RECORD_KEY, *DECISION_COLUMNS]


def outcomes_table_name(feed: Feed) -> str:
    """Return the name of the lineage table that logs each record's outcome and keys when first seen or changed."""
    return f"{feed.name}_outcomes"


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def reject_on_violations(
    df: DataFrame, outcome: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Set `outcome` on pending rows that match a violation condition, using the first match as the reason."""
    return reject_with_reason(df, outcome, first_matching_label(conditions))


def reject_with_reason(df: DataFrame, outcome: str, reason: Column) -> DataFrame:
    """Set `outcome` and the rejection reason on pending rows where `reason` is not null."""
    flagged = df.withColumn("_fault", when(isnull("outcome"), reason))
    updates = {
        "outcome": coalesce("outcome", when(isnotnull("_fault"), outcome)),
        "rejection_reason": coalesce("rejection_reason", "_fault"),
    }
    return flagged.withColumns(updates).drop("_fault")


@dataclass(frozen=True)
class RowCounts:
    """Row counts by outcome for one feed, or summed across several feeds."""

    duplicate: int = 0
    rejected: int = 0
    quarantined: int = 0
    skipped: int = 0
    loaded: int = 0

    @classmethod
    def of(cls, outcomes: DataFrame) -> "RowCounts":
        groups = ([DUPLICATE], [REJECTED], [INVALID, ORPHAN], [EXISTS], [INSERTED])
        return cls(
            *outcomes.agg(*[count_if(has_outcome(*group)) for group in groups]).first()
        )

    @property
    def transformed(self) -> int:
        """Number of rows that passed cleaning."""
        return self.quarantined + self.skipped + self.loaded

    @property
    def extracted(self) -> int:
        return self.duplicate + self.rejected + self.transformed

    def __add__(self, other: "RowCounts") -> "RowCounts":
        return RowCounts(
            *[left + right for left, right in zip(astuple(self), astuple(other))]
        )
