import pytest
from pyspark.sql import functions as F

from wardlens.sources import read_inferred_csv, read_partitioned, read_typed_csv


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_typed_csv_binds_by_position_and_fails_on_bad_values(spark, tmp_path):
    # Made-up observation rows; the header names are ignored, columns bind by position.
    good = _write(tmp_path / "obs.csv",
                  'DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE\n'
                  '2021-01-15,P1,E1,laboratory,4548-4,"Hemoglobin A1c ""HbA1c""",7.2,%,numeric\n'
                  '2021-01-16,P1,E1,survey,72166-2,Tobacco,,,text\n')
    df = read_typed_csv(spark, good, "observations")
    rows = df.orderBy("date").collect()
    assert str(rows[0].date) == "2021-01-15" and rows[0].value == "7.2"
    assert rows[0].description == 'Hemoglobin A1c "HbA1c"'
    assert df.schema["date"].dataType.simpleString() == "date"
    bad = _write(tmp_path / "bad.csv",
                 'DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE\n'
                 'not-a-date,P1,E1,laboratory,4548-4,A1c,7.2,%,numeric\n')
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, "observations").collect()


def test_inferred_csv_and_partitioned_read(spark, tmp_path):
    path = _write(tmp_path / "features.csv", "stay_id,age,latest_a1c\ns1,70,7.2\ns2,,\n")
    df = read_inferred_csv(spark, path)
    assert dict(df.dtypes) == {"stay_id": "string", "age": "int", "latest_a1c": "double"}
    root = str(tmp_path / "zone")
    (spark.createDataFrame([(1, 2026, 6), (2, 2026, 7), (3, 2027, 1)], "v int, year int, month int")
     .write.partitionBy("year", "month").parquet(root))
    part = read_partitioned(spark, root, year=2026, month=7)
    assert [r.v for r in part.collect()] == [2]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert read_partitioned(spark, root, year=2030).where(F.col("v") > 0).count() == 0
