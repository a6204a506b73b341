import pyarrow.parquet as pq
import pytest

from closecall.cli import JOBS, STREAMS, build_parser, main
from closecall.settings import ClassWeights
from tests.support import collect_sorted_rows


def test_every_job_has_help(capsys):
    for name in [*JOBS, *(stream.name for stream in STREAMS)]:
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out


def test_run_date_and_output_are_required(capsys):
    with pytest.raises(SystemExit):
        main(["daily_pick_reports", "--data", "tables"])
    assert "required: --run-date, --output" in capsys.readouterr().err


def test_weights_are_parsed():
    options = build_parser().parse_args(
        ["window_sentiment", "--data", "tables", "--weights", "1,0,-2"]
    )
    assert options.weights == ClassWeights(1, 0, -2)


def test_job_applies_options_and_saves_result(spark, awkward_dir, tmp_path, output):
    options = [
        "--symbols",
        "AAA",
        "FLAT",
        "--start",
        "2024-04-01",
        "--save",
        str(tmp_path / "result"),
    ]
    main(["price_history_export", "--data", awkward_dir, "--output", output, *options])
    saved = spark.read.parquet(str(tmp_path / "result")).selectExpr(
        "symbol", "month(trade_date)"
    )
    assert collect_sorted_rows(saved.distinct()) == [("AAA", 4), ("FLAT", 4)]
