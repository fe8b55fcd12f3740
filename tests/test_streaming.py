import pyarrow.parquet as pq

from helpers import assert_matches_sql, data_dir, duck
from wardlens.streaming import encounters as se
from wardlens.streaming.reference_sql import ENCOUNTER_STREAM_INGEST_SQL


def _land(table, folder, parts, order):
    folder.mkdir(parents=True, exist_ok=True)
    n = table.num_rows
    size = (n + parts - 1) // parts
    chunks = [table.slice(i * size, size) for i in range(parts)]
    for k, idx in enumerate(order):
        pq.write_table(chunks[idx], folder / f"encounters-{k:03d}.parquet")


def test_stream_matches_reference_and_survives_restart(spark, tmp_path):
    root = data_dir("odd")
    table = pq.read_table(f"{root}/encounters.parquet")
    con = duck(root)
    # Files land in two waves; the query is stopped in between and restarted on its checkpoint.
    landing = tmp_path / "landing"
    _land(table, landing, 6, [0, 1, 2])
    out = str(tmp_path / "out")
    q = se.start_encounter_stream(spark, str(landing), out, f"{out}/_checkpoint", max_files_per_trigger=1)
    q.awaitTermination()
    for k, idx in enumerate([3, 4, 5]):
        pq.write_table(table.slice(idx * ((table.num_rows + 5) // 6), (table.num_rows + 5) // 6),
                       landing / f"encounters-{k + 3:03d}.parquet")
    q = se.start_encounter_stream(spark, str(landing), out, f"{out}/_checkpoint", max_files_per_trigger=2)
    q.awaitTermination()
    assert_matches_sql(se.ingested_encounters(spark, out), con, ENCOUNTER_STREAM_INGEST_SQL)
    # Another arrival order and batch size gives the same table.
    landing2 = tmp_path / "landing2"
    _land(table, landing2, 6, [5, 3, 1, 0, 4, 2])
    out2 = str(tmp_path / "out2")
    q = se.start_encounter_stream(spark, str(landing2), out2, f"{out2}/_checkpoint", max_files_per_trigger=4)
    q.awaitTermination()
    assert_matches_sql(se.ingested_encounters(spark, out2), con, ENCOUNTER_STREAM_INGEST_SQL)


def test_stream_drops_repeats_and_quarantines_conflicts(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    from wardlens.sources.schemas import ENCOUNTERS

    def row(i, pid, cost):
        # Made-up encounter rows; only id, patient and cost matter here.
        return (i, dt.date(2021, 1, 1), dt.date(2021, 1, 2), pid, "org", "prov", "pay", "inpatient", "c", "d",
                Decimal("1.00"), Decimal(cost), Decimal("0.00"), None, None)

    waves = [[row("X", "P1", "10.00"), row("Z", "P3", "5.00")],
             [row(" x ", "p1", "10.00"), row("Y", "P2", "20.00")],       # X repeated (after normalizing)
             [row("X", "P1", "99.00"), row(None, "P4", "1.00"), row("Y", "P2", "20.00")]]  # X conflicts later
    landing = tmp_path / "landing"
    for k, rows in enumerate(waves):
        spark.createDataFrame(rows, ENCOUNTERS).coalesce(1).write.parquet(str(landing / f"part{k}"))
    out = str(tmp_path / "out")
    for k in range(len(waves)):
        q = se.start_encounter_stream(spark, str(landing / f"part{{{','.join(str(i) for i in range(k + 1))}}}"),
                                      out, f"{out}/_checkpoint")
        q.awaitTermination()
    result = se.ingested_encounters(spark, out)
    assert sorted(r.id for r in result.collect()) == ["y", "z"]
    reasons = [(r.id, r.reason) for r in se.quarantined_encounters(spark, out).select("id", "reason").collect()]
    # Both versions of the conflicting row are shown.
    assert sorted(reasons, key=str) == [("x", "conflicting id"), ("x", "conflicting id"), (None, "null id")]
    assert spark.read.parquet(f"{out}/conformed").where(F.col("id") == "y").count() == 1


def test_rows_that_differ_in_a_dropped_column_only_conflict(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from wardlens.sources.schemas import ENCOUNTERS

    # Made-up rows of one visit billed to two payers; the payer isn't kept in the conformed table.
    rows = [("X", dt.date(2021, 1, 1), None, "P", "org", "prov", payer, "inpatient", "c", "d",
             Decimal("1.00"), Decimal("2.00"), Decimal("0.00"), None, None) for payer in ("pay1", "pay2")]
    spark.createDataFrame(rows, ENCOUNTERS).write.parquet(str(tmp_path / "landing"))
    out = str(tmp_path / "out")
    se.start_encounter_stream(spark, str(tmp_path / "landing"), out, f"{out}/_checkpoint").awaitTermination()
    assert se.ingested_encounters(spark, out).count() == 0
    assert se.quarantined_encounters(spark, out).count() == 2
