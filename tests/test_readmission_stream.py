import numpy as np
import pyarrow.parquet as pq
import pytest

from helpers import assert_matches_sql, data_dir, duck
from wardlens.sources import read_clinical
from wardlens.streaming import readmissions as sr


@pytest.mark.parametrize("files", [1, 3])
def test_list_equals_the_cohort_after_every_wave_in_any_order(spark, tmp_path, files):
    root = data_dir("odd")
    table = pq.read_table(f"{root}/encounters.parquet")
    shuffled = table.take(np.random.default_rng(files).permutation(table.num_rows))
    size = -(-table.num_rows // 4)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    patients = read_clinical(spark, root, "patients")
    con = duck(root, ("patients",))
    # The query stops after each wave and goes on from its checkpoint; the third wave repeats earlier rows.
    for wave, parts in enumerate(([0], [2, 1], [0, 2], [3])):
        for part in parts:
            pq.write_table(shuffled.slice(part * size, size), landing / f"encounters-{wave}-{part}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW encounters AS SELECT * FROM read_parquet('{landing}/*.parquet')")
        sr.start_readmission_stream(spark, str(landing), out, f"{out}/_checkpoint", files).awaitTermination()
        assert_matches_sql(sr.current_readmissions(patients, out), con, sr.READMISSION_STREAM_SQL)


def test_late_visits_join_lengthen_and_separate_stays():
    days = {10: 12, 30: 31}
    assert sr.returns_of(days) == [(30, 10, 12)]
    assert sr.returns_of(days | {12: 30}) == []
    assert sr.returns_of(days | {20: sr.OPEN}) == [(20, 10, 12)]
    assert sr.returns_of(days | {43: 44, 75: 75}) == [(30, 10, 12), (43, 30, 31)]
    assert sr.returns_of({}) == [] and sr.returns_of({5: sr.OPEN, 6: 6}) == []
