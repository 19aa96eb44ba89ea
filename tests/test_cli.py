import pytest

from gatehouse.cli import main
from gatehouse.registry import get_jobs


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(get_jobs())
    assert "log_tail [lines=50]" in lines


def test_run_applies_options_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    main(
        [
            "run",
            "table_preview",
            "--data",
            awkward_dir,
            "--set",
            "rows=3",
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3


@pytest.mark.parametrize(
    ("flags", "printed"), [([], "user_name"), (["--explain"], "shuffles")]
)
def test_run_prints_result_or_plan(spark, awkward_dir, capsys, flags, printed):
    main(
        [
            "run",
            "table_preview",
            "--data",
            awkward_dir,
            "--set",
            "table=accounts",
            *flags,
        ]
    )
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize("option", ["colour=red", "rows"])
def test_invalid_option_exits_with_usage_error(option):
    with pytest.raises(SystemExit):
        main(["run", "table_preview", "--data", "anywhere", "--set", option])
