"""Readers and writers: headed tab-separated input, the CSV forecast sink and key guards."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import assert_same, spark_frame
from sharecast.operators import cleaning, panel as po
from sharecast.operators.quality import assert_unique
from sharecast.sources.tables import read_shipments, read_shipments_text


def test_tab_separated_input_gives_the_same_panel(spark, tables_odd):
    raw = read_shipments(spark, tables_odd)
    folder = tempfile.mkdtemp(prefix="tsv-")
    # shuffled column order plus an extra column: binding must go by header name
    cols = list(reversed(raw.columns))
    (raw.withColumn("extra", F.lit("x")).select("extra", *cols)
     .write.mode("overwrite").option("header", True).option("sep", "\t")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(folder, "lines")))
    text = read_shipments_text(spark, os.path.join(folder, "lines"))
    assert text.columns == raw.columns
    want = spark_frame(po.share_panel(cleaning.clean_lines(raw)))
    got = spark_frame(po.share_panel(cleaning.clean_lines(text)))
    assert_same(got, want)


def test_repeated_keys_are_refused(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "k string, v int")
    with pytest.raises(ValueError):
        assert_unique(df, ["k", "v"])
    assert assert_unique(df.distinct(), ["k"]).count() == 2


def test_quarantined_and_kept_lines_are_exactly_the_input(spark, tables_odd):
    from sharecast.operators import quality
    raw = read_shipments(spark, tables_odd)
    quarantined = quality.quarantined_lines(raw)
    kept = cleaning.clean_lines(raw)
    assert quarantined.count() + kept.count() == raw.count()
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "long_code"}


def test_uri_paths_missing_inputs_and_empty_input(spark, tables_small):
    from sharecast.sources.tables import read_table, require_rows
    by_uri = read_table(spark, "file://" + tables_small, "stations")
    assert by_uri.count() == read_table(spark, tables_small, "stations").count() > 0
    with pytest.raises(Exception):
        read_table(spark, os.path.join(tables_small, "no-such-folder"), "shipments").count()
    with pytest.raises(ValueError):
        require_rows(read_shipments(spark, tables_small).limit(0), "shipments")


def test_market_files_keep_text_and_refuse_extra_fields(spark, tmp_path):
    # made-up lines: a quoted tab and line break, spaces, a token, and a column unknown here
    (tmp_path / "a.tsv").write_text('remarks\tshipment_id\tother\tproduct\tbenchmark_revenue\n'
                                    '" a\t""b""\nc\\ "\t1\tx\t gen \t1.5\n\t2\tx\tNA\tNaN\n', encoding="utf-8")
    got = read_shipments_text(spark, str(tmp_path / "a.tsv")).orderBy("shipment_id").collect()
    assert [(r["remarks"], r["product"], r["benchmark_revenue"]) for r in got] == [(' a\t"b"\nc\\ ', " gen ", 1.5),
                                                                                    (None, None, None)]
    (tmp_path / "b.tsv").write_text("product\tshipment_id\nGEN\t1\nGEN\t2\t3\n", encoding="utf-8")
    with pytest.raises(Exception, match="[Mm]alformed"):
        read_shipments_text(spark, str(tmp_path / "b.tsv")).collect()
