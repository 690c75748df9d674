"""Business constants of the warehouse, gathered in one frozen object.

Every rule that depends on a code list, a cut-off date or a threshold reads it
from ``Settings`` so a deployment can change it in one place.  ``as_of`` is the
date that stands in for "today" in every overdue, age and custody rule; fixing
it makes a run repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Date stored in place of a missing date by the landing rules.
SENTINEL_DATE = dt.date(1900, 1, 1)


def default_development_names() -> dict[int, str]:
    """Plain labels for the published development ids, until a deployment supplies its own names."""
    return {number: f"Empreendimento {number:02d}" for number in range(1, 35)}


@dataclass(frozen=True)
class Settings:
    """Constants of the business rules; defaults are the production values."""

    # Date that replaces the wall clock in every date comparison.
    as_of: dt.date = dt.date(2025, 12, 31)
    # Group companies whose records are published in the company dimension.
    allowed_companies: tuple[int, ...] = (1, 4, 5, 6, 8, 9, 10, 11, 12, 16)
    # Cash accounts whose settlements count even when not cleared.
    special_cash_accounts: tuple[str, ...] = ("0013", "0014")
    # Uncleared cash lines dated before this day still count as received.
    uncleared_cutoff: dt.date = dt.date(2016, 1, 1)
    # A receipt within this many days of the sale counts as paid up front.
    early_receipt_days: int = 10
    # A sale paid off within this many days counts as paid up front.
    upfront_payoff_days: int = 31
    # Instalment types that are barter or donation, not money.
    barter_instalment_types: tuple[int, ...] = (14, 16, 21, 26, 27, 70, 71)
    # Ledger component codes that mark an entry as barter.
    barter_components: tuple[int, ...] = (18, 26, 27)
    # Pending-settlement codes that close an entry's open balance.
    closing_pending_codes: tuple[int, ...] = (8, 9)
    # Party code of the sales director, never credited as manager.
    sales_director: str = "00008551"
    # Seller roles by grpven code.
    broker_groups: tuple[str, ...] = ("1", "2")
    manager_groups: tuple[str, ...] = ("3",)
    # Segmentation: sales at or below this header value are ignored.
    min_sale_value: int = 5000
    # Segmentation: development left out of the production feature.
    excluded_development: int = 17
    # Segmentation: parties (staff and partners) left out of the feature.
    excluded_customers: tuple[str, ...] = (
        "00004711", "00004245", "00005324", "00005491", "00000503", "00002075",
        "00003077", "00015029", "00006002", "00022574", "00008201", "00013577",
        "00019459", "00001099", "00007969", "00000581", "00000434",
    )
    # Development ids without a short code; others in 1..34 get 'EMP nn'.
    development_code_range: tuple[int, int] = (1, 34)
    development_code_exceptions: tuple[int, ...] = (17, 21, 24)
    # Names shown for developments; an id that is missing here has no name.
    development_names: dict[int, str] = field(default_factory=default_development_names)
    # Skew handling: a join key with more rows than this is spread over salts
    # of about this many rows each.
    hot_rows_per_bucket: int = 1_000_000
    # Landed tables written bucketed by their ledger-entry key, so the
    # receivables chain joins and aggregates them without a shuffle.  None
    # takes the session's spark.sql.shuffle.partitions when the snapshot is
    # written (the count is stored with the table, so readers never guess it).
    snapshot_buckets: int | None = None
    # Salt of the name masking; change it to draw a different set of names.
    mask_salt: str = "lotwise"
    # Longest lot description kept on landing.
    lot_description_length: int = 254
    # K-means settings of the customer segmentation.
    clusters: int = 3
    kmeans_restarts: int = 10
    kmeans_max_iter: int = 300
    kmeans_tol: float = 1e-4
    kmeans_seed: int = 42

    def with_as_of(self, as_of: dt.date | str | None) -> "Settings":
        """Copy with another ``as_of``; ``None`` keeps the current one."""
        if as_of is None:
            return self
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        from dataclasses import replace

        return replace(self, as_of=as_of)


DEFAULT = Settings()
