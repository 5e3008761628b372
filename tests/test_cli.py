from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brandweave.cli import build_parser, discover_jobs, main
from tests.support import bag, rows


def test_parses_options_using_type_annotations(tmp_path):
    # Dummy JDBC connection properties.
    (tmp_path / "jdbc.json").write_text('{"user": "example"}')
    parse = build_parser().parse_args
    assert parse(["full_run_rollforward", "--run-date", "2024-01-08"]).run_date == date(
        2024, 1, 8
    )
    assert parse(
        ["score_threshold_sweep", "--thresholds-pct", "50", "75"]
    ).thresholds_pct == [50, 75]
    assert parse(["abnormal_cluster_audit", "--either-side"]).either_side
    export_args = parse(
        [
            "export_database_master",
            "--url",
            "jdbc:none",
            "--properties",
            f"{tmp_path}/jdbc.json",
        ]
    )
    assert export_args.properties == {"user": "example"}


@pytest.mark.parametrize(
    "arguments",
    [[], ["load_catalog_csv"], ["weekly_run", "--table", "masters=somewhere"]],
)
def test_rejects_incomplete_commands(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_job_reads_named_table_and_saves_result(spark, tmp_path):
    (tmp_path / "matches.csv").write_text(
        "brand_a,brand_b,sku_uuid_a,sku_uuid_b\nAcme,ACME,1,2\n"
    )
    main(
        [
            "brand_neighbours",
            "--table",
            f"staged_matches=csv:{tmp_path}/matches.csv",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert rows(pq.read_table(tmp_path / "out")) == bag(
        [("Acme", ["ACME"], 1), ("ACME", ["Acme"], 1)]
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
