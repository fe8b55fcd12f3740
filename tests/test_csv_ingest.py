import pytest

from helpers import data_dir
from wardlens.plans.csv_ingest import control_totals, raw_csv_ingest
from wardlens.sources import CLINICAL_TABLES, read_clinical, read_typed_csv


def _export(spark, folder):
    for name in CLINICAL_TABLES:
        (read_clinical(spark, data_dir("odd"), name).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv"))


def test_every_row_and_value_comes_back(spark, tmp_path):
    _export(spark, tmp_path)
    got = raw_csv_ingest(spark, str(tmp_path), str(tmp_path / "typed"))
    want = None
    for name in CLINICAL_TABLES:
        raw, typed = read_clinical(spark, data_dir("odd"), name), read_clinical(spark, str(tmp_path / "typed"), name)
        assert raw.exceptAll(typed).count() == 0 and typed.exceptAll(raw).count() == 0
        mine = control_totals(name, raw)
        want = mine if want is None else want.unionByName(mine)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_quotes_breaks_blanks_and_empty_text(spark, tmp_path):
    head = "start_date,stop_date,patient_id,encounter_id,system,code,description"
    (tmp_path / "c.csv").write_text(head + '\n2020-01-01,, P ,"",s,007,"a ""b"", c\nd"\n', encoding="utf-8")
    row = tuple(read_typed_csv(spark, str(tmp_path / "c.csv"), "conditions").first())
    assert row[1:] == (None, " P ", "", "s", "007", 'a "b", c\nd')


def test_a_value_that_does_not_fit_stops_the_load(spark, tmp_path):
    _export(spark, tmp_path)
    head = "start_date,stop_date,patient_id,encounter_id,system,code,description"
    (tmp_path / "conditions.csv" / "part-bad.csv").write_text(head + "\nyesterday,,p,e,s,c,d\n", encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED|yesterday"):
        raw_csv_ingest(spark, str(tmp_path), str(tmp_path / "typed"))
    assert not (tmp_path / "typed" / "conditions.parquet" / "_SUCCESS").exists()


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    head = "start_date,stop_date,patient_id,encounter_id,system,code,description"
    # Made-up conditions: line breaks, quotes and commas in values, some of them longer than a block.
    texts = [f'n{i} says ""yes"", then\n\n"",""\r\n{"long line\n" * (400 if i % 97 == 0 else i % 4)}end' for i in range(600)]
    rows = [f'2020-01-01,,p{i},e,s,{i},"{t}"' if i % 3 else f"2020-01-01,,p{i},e,s,{i},plain" for i, t in enumerate(texts)]
    (tmp_path / "c.csv").write_bytes("\n".join([head, *rows, ""]).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path / "c.csv")).rdd.getNumPartitions() > 10
        got = {r.code: r.description for r in read_typed_csv(spark, str(tmp_path / "c.csv"), "conditions").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {str(i): t.replace('""', '"') if i % 3 else "plain" for i, t in enumerate(texts)}
