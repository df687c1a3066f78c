"""Storage jobs: full refresh, catalog declaration, inspection SQL, landing."""

from __future__ import annotations


def test_empty_raw_folder_reads_as_empty_bronze(spark, scratch):
    import os

    from eventlake.plans import bronze
    from eventlake.schemas import LANDED_FORECAST_DOCUMENT, LANDED_GUEST_RECORD, LANDED_INVITATION_RECORD
    from eventlake.sources.lake import read_json_typed

    os.makedirs(scratch, exist_ok=True)
    assert bronze.bronze_guests(read_json_typed(spark, scratch, LANDED_GUEST_RECORD)).count() == 0
    assert bronze.bronze_invitations(read_json_typed(spark, scratch, LANDED_INVITATION_RECORD)).count() == 0
    documents = read_json_typed(spark, scratch, LANDED_FORECAST_DOCUMENT)
    assert bronze.bronze_forecast(documents, "2026-04-01 00:00:00").count() == 0
