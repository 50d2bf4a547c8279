import os

from salesmart.__main__ import main


def test_cli_load_segment_export_and_query(spark, small, scratch, capsys):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "out")
    main(["load", "--source", small, "--store", store])
    main(["segment", "--store", store, "--restarts", "2"])
    main(["export", "--store", store, "--out", out])
    assert "fact_sales" in capsys.readouterr().out
    main(["query", "kpi_summary", "--source", small, "--out", os.path.join(scratch, "kpi")])
    assert spark.read.parquet(os.path.join(scratch, "kpi")).count() == 1
