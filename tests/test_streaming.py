"""Streaming jobs end with the same tables as their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt

from builders import facts, sheet_rows
from oracle import normalized
from retentio import schema as S
from retentio.operators import conform, kpis
from retentio.session import scratch_path
from retentio.streaming import ingest, monthly


def test_feed_ingest_survives_restarts(spark):
    rows = sheet_rows(spark, [dict(distributor="GDO", executed_raw=f"{d:02d}/01/2026", contract=str(d))
                              for d in range(1, 21)] + [dict(), dict(contract="5")])
    landing, table, checkpoint = (scratch_path(spark, p) for p in ("landing", "facts", "checkpoint"))
    first, second = rows.filter("source_row % 2 = 0"), rows.filter("source_row % 2 = 1")
    first.write.parquet(landing + "/part-a")
    ingest.start_feed_ingest(spark, landing + "/*", table, checkpoint).awaitTermination()
    second.write.parquet(landing + "/part-b")
    ingest.start_feed_ingest(spark, landing + "/*", table, checkpoint).awaitTermination()
    ingest.start_feed_ingest(spark, landing + "/*", table, checkpoint).awaitTermination()
    cols = list(S.CONFORMED_COLUMNS[:-1])
    got = normalized(tuple(r) for r in ingest.read_ingested(spark, table).select(*cols).collect())
    want = normalized(tuple(r) for r in conform.conform_feed(rows).select(*cols).collect())
    assert got == want and len(got) == 21


def test_monthly_stream_counts_late_rows(spark):
    base = [dict(month_key="ENERO", status_key="RETENIDO", desk_key="INBOUND"),
            dict(month_key="FEBRERO", status_key="CANCELADO", desk_key="OUTBOUND"),
            dict(executed_on=dt.date(2026, 3, 2), status_key="NO CONTACTO")]
    early = facts(spark, base)
    late = facts(spark, [dict(month_key="ENERO", status_key="CANCELADO")])  # loaded months later
    landing, folder, checkpoint = (scratch_path(spark, p) for p in ("landing", "monthly", "checkpoint"))
    published = monthly.monthly_table(spark, "test_monthly_kpis", folder)
    early.write.parquet(landing + "/a")
    monthly.start_monthly_kpis(spark, landing + "/*", published, checkpoint).awaitTermination()
    late.write.parquet(landing + "/b")
    monthly.start_monthly_kpis(spark, landing + "/*", published, checkpoint).awaitTermination()
    got = normalized(tuple(r) for r in published.read().collect())
    want = normalized(tuple(r) for r in kpis.monthly_kpis(early.unionByName(late)).collect())
    assert got == want
