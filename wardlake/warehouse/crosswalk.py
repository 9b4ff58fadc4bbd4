"""Crosswalk from source patient ids to patients, used to link a dropped duplicate's stays to the surviving record."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from wardlake.cleaning.feeds import DUPLICATE
from wardlake.operators.joins import lookup_join
from wardlake.operators.pruning import prune_by_keys
from wardlake.scratch import materialize
from wardlake.session import union_all
from wardlake.sources.store import Draft
from wardlake.warehouse.outcomes import has_outcome

CROSSWALK = "patient_id_crosswalk"

_SOURCE_ID = "source_patient_id"


def resolve_links(id_mappings: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per source id with its resolved `patient_id` and `link` type.

    `id_mappings` holds (source id, patient id) pairs in order of precedence, `direct` first. The link is `direct` if a
    patient has that source id, `duplicate` if it resolves only through another mapping, and `unresolved` otherwise.
    """
    candidates = (
        union_all(
            df.select(_SOURCE_ID, col("patient_id").alias(name))
            for name, df in id_mappings.items()
        )
        .filter(col(_SOURCE_ID) != "")
        .groupBy(_SOURCE_ID)
        .agg(*[F.min(name).alias(name) for name in id_mappings])
    )
    patient_id = coalesce(*id_mappings)
    link = (
        when(isnotnull("direct"), "direct")
        .when(isnotnull(patient_id), "duplicate")
        .otherwise("unresolved")
    )
    return candidates.select(
        _SOURCE_ID, patient_id.alias("patient_id"), link.alias("link")
    )


def update_crosswalk(draft: Draft, patients: DataFrame, outcomes: DataFrame) -> None:
    """Update the crosswalk for the source ids in a load's `outcomes`. `patients` is the table before the load.

    An id is linked as a duplicate if its row was dropped in favor of one loaded into the warehouse. Existing links are
    kept unless they become direct. The first load backfills all stored patients; later loads upsert only changed links.
    """
    survivors = outcomes.filter(isnotnull("patient_id")).select(
        col("raw_id").alias("kept_raw_id"), "patient_id"
    )
    duplicates = outcomes.filter(has_outcome(DUPLICATE)).select(
        "raw_id", "kept_raw_id", _SOURCE_ID
    )
    via_survivor = lookup_join(duplicates, survivors, "kept_raw_id", row_id="raw_id")

    def get_direct_links(existing_patients: DataFrame) -> DataFrame:
        return union_all(
            df.select(_SOURCE_ID, "patient_id") for df in (existing_patients, outcomes)
        )

    if CROSSWALK not in draft:
        draft.replace(
            CROSSWALK,
            resolve_links(
                {"direct": get_direct_links(patients), "via_survivor": via_survivor}
            ),
        )
        return
    existing_links = prune_by_keys(draft[CROSSWALK], outcomes, _SOURCE_ID)
    id_mappings = {
        "direct": get_direct_links(prune_by_keys(patients, outcomes, _SOURCE_ID)),
        "kept": existing_links.filter(col("link") != "direct"),
        "via_survivor": via_survivor,
    }
    incoming_links = resolve_links(id_mappings).join(
        outcomes.select(_SOURCE_ID).distinct(), _SOURCE_ID, "left_semi"
    )
    changed_links = materialize(incoming_links.subtract(existing_links))
    if not changed_links.isEmpty():
        draft.upsert(CROSSWALK, changed_links, [_SOURCE_ID])
